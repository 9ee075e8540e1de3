SELECT cohort,
       count(*) AS image_count,
       avg(pull_count) AS mean_pulls,
       median(pull_count) AS median_pulls,
       max(pull_count) AS max_pulls
FROM (
    SELECT 'all' AS cohort, pull_count FROM images
    UNION ALL
    SELECT 'scanned', pull_count FROM images WHERE is_scanned
)
WHERE pull_count IS NOT NULL
GROUP BY cohort
