WITH options AS (
    SELECT unnest(list_distinct(list(pay_method))) AS pay_method,
           list_distinct(list(system_name)) AS systems,
           list_distinct(list(browser_name)) AS browsers
    FROM dim_channel
)
SELECT row_number() OVER (ORDER BY channel_type, pay_method, system_name, browser_name)
           AS channel_key,
       *
FROM (
    SELECT 'ONLINE' AS channel_type, system_name, unnest(browsers) AS browser_name, pay_method
    FROM (SELECT *, unnest(systems) AS system_name FROM options)
    UNION ALL
    SELECT 'OFFLINE', NULL, NULL, pay_method FROM options
)
