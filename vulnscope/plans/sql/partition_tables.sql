-- Partitioning loses and doubles no row. A data folder has no quarantine yet.
SELECT 'images' AS table_name, count(*) AS row_count, count(DISTINCT image_name) AS image_keys
FROM images
UNION ALL
SELECT 'image_vulnerabilities', count(*), count(DISTINCT image_id) FROM image_vulnerabilities
UNION ALL
SELECT 'scan_metadata', count(*), count(DISTINCT image_id) FROM scan_metadata
UNION ALL
SELECT 'quarantine', 0, 0
