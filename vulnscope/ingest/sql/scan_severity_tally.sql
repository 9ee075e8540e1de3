SELECT image_name,
       attempted_at,
       image_size,
       count(pos) AS total_vulnerabilities,
       count(*) FILTER (severity = 'Critical') AS critical_count,
       count(*) FILTER (severity = 'High') AS high_count,
       count(*) FILTER (severity = 'Medium') AS medium_count,
       count(*) FILTER (severity = 'Low') AS low_count,
       count(*) FILTER (severity = 'Negligible') AS negligible_count,
       count(*) FILTER (severity = 'Unknown') AS unknown_count
FROM {{parsed_attempts}} LEFT JOIN {{flatten_matches}} USING (image_name, attempted_at)
WHERE finished AND well_formed
GROUP BY ALL
