SELECT CASE grouping(severity_rank, fix_state)
           WHEN 0 THEN 'both' WHEN 1 THEN 'severity' WHEN 2 THEN 'fix_state' ELSE 'all'
       END AS grain,
       severity_rank,
       fix_state,
       count(*) AS findings,
       count(DISTINCT image_id) AS affected_images,
       100 * count(*) / max(count(*)) OVER () AS percentage
FROM image_vulnerabilities JOIN {{ranked_vulnerabilities}} USING (vulnerability_id)
GROUP BY CUBE (severity_rank, fix_state)
HAVING count(*) > 0
