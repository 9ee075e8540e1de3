-- Stored pairs of vulnerability and package version that no range of the advisory list covers.
WITH numbered AS {{version_numbers}},
covered AS (
    SELECT package_id, vulnerability_name
    FROM packages
    JOIN advisory_ranges USING (package_name)
    JOIN numbered own ON own.version = package_version
    LEFT JOIN numbered low ON low.version = nullif(introduced_version, '0')
    LEFT JOIN numbered high ON high.version = fixed_version
    WHERE coalesce(low.numbers <= own.numbers, true) AND coalesce(own.numbers < high.numbers, true)
),
uncovered AS (
    SELECT vulnerability_name, severity, package_name, package_version, count(*) AS images
    FROM image_vulnerabilities
    JOIN images USING (image_id)
    JOIN vulnerabilities USING (vulnerability_id)
    JOIN packages USING (package_id)
    ANTI JOIN covered USING (package_id, vulnerability_name)
    GROUP BY ALL
)
SELECT vulnerability_name, severity, package_name, package_version,
       CASE
           WHEN vulnerability_name NOT IN (SELECT vulnerability_name FROM advisory_ranges)
               THEN 'advisory_not_listed'
           WHEN EXISTS (
               SELECT * FROM advisory_ranges r
               WHERE r.vulnerability_name = u.vulnerability_name AND r.package_name = u.package_name
           ) THEN 'version_not_covered'
           ELSE 'package_not_listed'
       END AS reason,
       images
FROM uncovered u
