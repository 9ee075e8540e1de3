-- Advisories whose ranges cover a package that an image holds, unless it has that finding already.
WITH numbered AS {{version_numbers}},
covered AS (
    SELECT package_id, vulnerability_name, package_name, package_version,
           first(fixed_version ORDER BY high.numbers DESC NULLS FIRST, fixed_version DESC)
               AS fixed_version
    FROM packages
    JOIN advisory_ranges USING (package_name)
    JOIN numbered own ON own.version = package_version
    LEFT JOIN numbered low ON low.version = nullif(introduced_version, '0')
    LEFT JOIN numbered high ON high.version = fixed_version
    WHERE coalesce(low.numbers <= own.numbers, true) AND coalesce(own.numbers < high.numbers, true)
    GROUP BY package_id, vulnerability_name, package_name, package_version
)
SELECT image_id, vulnerability_name, package_name, package_version, fixed_version,
       vulnerability_name NOT IN (SELECT vulnerability_name FROM vulnerabilities) AS is_new_advisory
FROM (SELECT DISTINCT image_id, package_id FROM image_vulnerabilities JOIN images USING (image_id))
JOIN covered USING (package_id)
ANTI JOIN (SELECT * FROM image_vulnerabilities JOIN vulnerabilities USING (vulnerability_id))
    USING (image_id, package_id, vulnerability_name)
