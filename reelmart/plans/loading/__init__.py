"""Full loads of dimensions, facts and entire warehouses, from raw feeds and into a database."""
