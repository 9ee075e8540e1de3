WITH fixes AS (
    SELECT DISTINCT vulnerability_name, package_name, package_version, attempted_at AS confirmed_at
    FROM {{flatten_matches}}
    WHERE fix_state <> ''
    QUALIFY fix_state = 'fixed' AND rank() OVER (
        PARTITION BY vulnerability_name, package_name, package_version ORDER BY attempted_at DESC
    ) = 1
)
SELECT vulnerability_name, package_name, package_version, severity, confirmed_at,
       count(*) AS outdated_findings
FROM image_vulnerabilities
JOIN vulnerabilities USING (vulnerability_id)
JOIN packages USING (package_id)
JOIN fixes USING (vulnerability_name, package_name, package_version)
WHERE fix_state IS DISTINCT FROM 'fixed'
GROUP BY ALL
