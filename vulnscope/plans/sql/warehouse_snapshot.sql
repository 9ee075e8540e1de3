WITH profiles AS (
    SELECT 'images' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM images
    ) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'vulnerabilities', * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM vulnerabilities
    ) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'packages', * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM packages
    ) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'image_vulnerabilities', * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM image_vulnerabilities
    ) UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'scan_metadata', * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM scan_metadata
    ) UNPIVOT (counts FOR column_name IN (*))
)
SELECT table_name,
       column_name,
       counts[1] AS row_count,
       counts[1] - counts[2] AS null_count,
       counts[3] AS distinct_count
FROM profiles
