SELECT image_id, vulnerability_name, package_name, package_version,
       first(fix_state ORDER BY attempted_at, pos) AS fix_state
FROM {{stored_matches}} ANTI JOIN (
    SELECT *
    FROM image_vulnerabilities
    JOIN vulnerabilities USING (vulnerability_id)
    JOIN packages USING (package_id)
) USING (image_id, vulnerability_name, package_name, package_version)
WHERE vulnerability_name IS NOT NULL AND package_name IS NOT NULL AND package_version IS NOT NULL
GROUP BY ALL
