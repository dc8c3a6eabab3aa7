SELECT * FROM ({{dimension_manifest}})
UNION ALL
SELECT 'fact_ticket_sales', count(*), min(fact_id), max(fact_id) FROM ({{load_fact_files}})
