-- The images after a catalog merge. The ids given to new names here are stand-ins.
SELECT coalesce(image_id, -1000000000000000 - row_number() OVER (ORDER BY image_name)) AS image_id,
       listing.*,
       image_size,
       coalesce(is_scanned, false) AS is_scanned,
       last_scanned,
       coalesce(download_status, 'pending') AS download_status
FROM {{winning_listings}} listing LEFT JOIN images USING (image_name)
UNION ALL
SELECT * FROM images ANTI JOIN source_catalog USING (image_name)
