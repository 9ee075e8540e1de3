SELECT row_number() OVER (ORDER BY coalesce(pull_count, 0) DESC, image_name)::INT AS position,
       image_id, image_name, pull_count
FROM images
WHERE NOT is_scanned AND download_status = 'pending'
QUALIFY position <= 1000
