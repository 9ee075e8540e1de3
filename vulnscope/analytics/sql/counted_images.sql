-- Every image with its number of findings, whether one is critical, and its pulls as a weight.
SELECT images.*,
       coalesce(findings, 0) AS findings,
       coalesce(critical, false) AS critical,
       greatest(coalesce(pull_count, 0), 0) AS pulls
FROM images LEFT JOIN (
    SELECT image_id, count(*) AS findings, bool_or(severity_rank = 1) AS critical
    FROM image_vulnerabilities LEFT JOIN {{ranked_vulnerabilities}} USING (vulnerability_id)
    GROUP BY image_id
) USING (image_id)
