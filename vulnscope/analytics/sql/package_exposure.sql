SELECT package_name,
       count(*) AS findings,
       count(DISTINCT package_id) AS version_count,
       count(DISTINCT vulnerability_id) AS vulnerability_count,
       count(DISTINCT image_id) AS affected_images,
       count(DISTINCT image_id) FILTER (severity_rank = 1) AS critical_images,
       100 * count(*) FILTER (fix_state = 'fixed') / count(*) AS fixable_percent
FROM image_vulnerabilities
JOIN packages USING (package_id)
LEFT JOIN {{ranked_vulnerabilities}} USING (vulnerability_id)
GROUP BY package_name
