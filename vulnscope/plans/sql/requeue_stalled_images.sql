SELECT image_id, image_name, 'pending' AS download_status, count(outcome) AS rejected_attempts
FROM images LEFT JOIN {{classify_attempts}} USING (image_name)
WHERE images.download_status = 'in_progress' AND NOT is_scanned
GROUP BY image_id, image_name
HAVING count(*) FILTER (outcome <> 'rejected') = 0
