-- The images per creation week that have each vulnerability, with its overall position.
SELECT date_trunc('week', created_at)::DATE AS week,
       position,
       vulnerability_name,
       count(DISTINCT image_id) AS affected_images
FROM image_vulnerabilities
JOIN images USING (image_id)
JOIN {{vulnerability_ranking}} USING (vulnerability_id)
GROUP BY ALL
