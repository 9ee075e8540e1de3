SELECT row_number() OVER (ORDER BY coalesce(pull_count, 0) DESC, image_name) AS position,
       image_name,
       publisher,
       count(DISTINCT vulnerability_id) AS urgent_vulnerabilities,
       string_agg(DISTINCT package_name, ', ' ORDER BY package_name) AS package_names
FROM image_vulnerabilities
JOIN images USING (image_id)
JOIN packages USING (package_id)
JOIN {{ranked_vulnerabilities}} USING (vulnerability_id)
WHERE fix_state = 'fixed' AND severity_rank = 1
GROUP BY image_name, publisher, pull_count
