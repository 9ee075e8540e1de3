SELECT publisher,
       row_number() OVER (
           PARTITION BY publisher ORDER BY count(DISTINCT image_id) DESC, vulnerability_name
       )::INT AS position,
       vulnerability_name,
       count(DISTINCT image_id) AS affected_images
FROM image_vulnerabilities
JOIN images USING (image_id)
JOIN vulnerabilities USING (vulnerability_id)
GROUP BY publisher, vulnerability_name
QUALIFY position <= 3
