SELECT 'finding_without_image' AS check_name,
       count(*) AS checked,
       count(*) FILTER (image_id NOT IN (SELECT image_id FROM images)) AS violations
FROM image_vulnerabilities
UNION ALL
SELECT 'finding_without_vulnerability', count(*),
       count(*) FILTER (vulnerability_id NOT IN (SELECT vulnerability_id FROM vulnerabilities))
FROM image_vulnerabilities
UNION ALL
SELECT 'finding_without_package', count(*),
       count(*) FILTER (package_id NOT IN (SELECT package_id FROM packages))
FROM image_vulnerabilities
UNION ALL
SELECT 'scan_without_image', count(*),
       count(*) FILTER (image_id NOT IN (SELECT image_id FROM images))
FROM scan_metadata
UNION ALL
SELECT 'counts_differ_from_total', count(*),
       count(*) FILTER (total_vulnerabilities <> critical_count + high_count + medium_count
                                                 + low_count + negligible_count + unknown_count)
FROM scan_metadata
UNION ALL
SELECT 'success_without_scan', count(*),
       count(*) FILTER (
           download_status = 'success' AND image_id NOT IN (SELECT image_id FROM scan_metadata)
       )
FROM images
UNION ALL
SELECT 'flag_contradicts_status', count(*),
       count(*) FILTER (is_scanned = (download_status IN ('pending', 'in_progress')))
FROM images
UNION ALL
SELECT 'more_findings_than_matches', count(*), count(*) FILTER (findings > coalesce(matches, 0))
FROM {{counted_images}}
LEFT JOIN (SELECT image_id, sum(total_vulnerabilities) AS matches FROM scan_metadata GROUP BY ALL)
    USING (image_id)
UNION ALL
SELECT 'unused_vulnerability', count(*),
       count(*) FILTER (
           vulnerability_id NOT IN (SELECT vulnerability_id FROM image_vulnerabilities)
       )
FROM vulnerabilities
UNION ALL
SELECT 'unused_package', count(*),
       count(*) FILTER (package_id NOT IN (SELECT package_id FROM image_vulnerabilities))
FROM packages
