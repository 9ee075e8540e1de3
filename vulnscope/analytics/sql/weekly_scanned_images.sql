SELECT date_trunc('week', created_at)::DATE AS week, count(*) AS total_images
FROM images
WHERE is_scanned
GROUP BY ALL
