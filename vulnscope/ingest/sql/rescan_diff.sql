WITH rescans AS (
    SELECT image_id, image_name, max(attempted_at) AS attempted_at
    FROM {{attempt_outcomes}} JOIN scan_metadata USING (image_id)
    WHERE outcome = 'success'
    GROUP BY ALL
    HAVING max(attempted_at) > max(scanned_at)
),
reported AS (
    SELECT image_id, vulnerability_name, package_name, package_version,
           bool_or(fix_state IS NOT DISTINCT FROM 'fixed') AS fixable
    FROM rescans JOIN {{flatten_matches}} USING (image_name, attempted_at)
    WHERE vulnerability_name IS NOT NULL
      AND package_name IS NOT NULL
      AND package_version IS NOT NULL
    GROUP BY ALL
),
kept AS (
    SELECT image_id, vulnerability_name, package_name, package_version,
           fix_state IS NOT DISTINCT FROM 'fixed' AS was_fixable
    FROM image_vulnerabilities
    JOIN vulnerabilities USING (vulnerability_id)
    JOIN packages USING (package_id)
),
compared AS (
    SELECT *
    FROM reported FULL JOIN kept USING (image_id, vulnerability_name, package_name, package_version)
)
SELECT image_id,
       attempted_at,
       count(fixable) FILTER (was_fixable IS NULL) AS introduced,
       count(was_fixable) FILTER (fixable IS NULL) AS resolved,
       count(fixable) FILTER (was_fixable IS NOT NULL) AS persisting,
       count(*) FILTER (fixable AND NOT was_fixable) AS newly_fixable
FROM rescans LEFT JOIN compared USING (image_id)
GROUP BY ALL
