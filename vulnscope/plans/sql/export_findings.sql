SELECT image_name, publisher, created_at, vulnerability_name, severity, severity_rank,
       package_name, package_version, fix_state
FROM image_vulnerabilities
JOIN images USING (image_id)
JOIN {{ranked_vulnerabilities}} USING (vulnerability_id)
JOIN packages USING (package_id)
