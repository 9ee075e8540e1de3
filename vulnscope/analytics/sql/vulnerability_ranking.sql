-- Every vulnerability that has findings, ranked by its number of images.
SELECT row_number() OVER (ORDER BY affected_images DESC, vulnerability_name)::INT AS position, *
FROM vulnerabilities JOIN (
    SELECT vulnerability_id, count(DISTINCT image_id) AS affected_images
    FROM image_vulnerabilities
    GROUP BY vulnerability_id
) USING (vulnerability_id)
