WITH counted AS (SELECT *, greatest(coalesce(pull_count, 0), 0) AS pulls FROM images)
SELECT image_id,
       row_number() OVER backlog AS position,
       (sum(pulls) OVER backlog)::BIGINT AS cumulative_pulls,
       100 * (cumulative_pulls + (SELECT coalesce(sum(pulls), 0) FROM counted WHERE is_scanned))
           / (SELECT nullif(sum(pulls), 0) FROM counted) AS covered_percent
FROM counted
WHERE NOT is_scanned AND download_status = 'pending'
WINDOW backlog AS (ORDER BY coalesce(pull_count, 0) DESC, image_name)
