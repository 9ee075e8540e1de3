WITH failures AS (
    SELECT DISTINCT *, replace(coalesce(pull_stderr, ''), image_name, '<image>') AS unnamed
    FROM scan_attempts
    WHERE pull_exit_code <> 0
)
SELECT unnamed.regexp_replace('[0-9]+', '<n>', 'g').regexp_replace('[ \t\r\n]+', ' ', 'g').trim(' ')
           AS error_pattern,
       count(*) AS attempts,
       count(DISTINCT image_name) AS image_count,
       min(attempted_at) AS first_at,
       max(attempted_at) AS last_at,
       count(*) FILTER (contains(pull_stderr, 'manifest unknown')) AS manifest_unknown_attempts
FROM failures
GROUP BY ALL
