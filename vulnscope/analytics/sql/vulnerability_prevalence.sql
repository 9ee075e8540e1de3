SELECT *, 100 * affected_images / nullif(total_scanned_images, 0) AS percentage
FROM (
    SELECT * EXCLUDE (vulnerability_id),
           (SELECT count(*) FROM images WHERE is_scanned) AS total_scanned_images
    FROM {{vulnerability_ranking}}
    WHERE position <= 20
)
