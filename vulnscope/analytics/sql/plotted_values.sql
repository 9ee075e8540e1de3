-- The three series behind the distribution charts: creation days, and two cohorts' log pulls.
SELECT 'created' AS series, epoch_us(created_at) / 86400e6 AS x
FROM images WHERE is_scanned AND created_at IS NOT NULL
UNION ALL
SELECT 'all', log10(pull_count) FROM images WHERE pull_count > 0
UNION ALL
SELECT 'scanned', log10(pull_count) FROM images WHERE pull_count > 0 AND is_scanned
