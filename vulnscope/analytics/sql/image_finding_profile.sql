SELECT image_id,
       download_status,
       count(package_id) AS findings,
       count(DISTINCT vulnerability_id) AS vulnerability_count,
       count(DISTINCT package_id) AS package_count,
       count(*) FILTER (fix_state = 'fixed') AS fixable_findings,
       min(coalesce(severity_rank, 7)) FILTER (package_id IS NOT NULL) AS worst_rank
FROM images
LEFT JOIN image_vulnerabilities USING (image_id)
LEFT JOIN {{ranked_vulnerabilities}} USING (vulnerability_id)
GROUP BY ALL
