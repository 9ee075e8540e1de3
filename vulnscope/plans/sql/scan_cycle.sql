WITH ingested AS (
    SELECT next.*, images.download_status AS status_before, pull_count
    FROM {{ingest_scan_attempts}} next JOIN images USING (image_id)
),
claims AS (
    SELECT image_id,
           row_number() OVER (ORDER BY coalesce(pull_count, 0) DESC, image_name)::INT
               AS claim_position
    FROM ingested
    WHERE NOT is_scanned AND download_status = 'pending'
    QUALIFY claim_position <= 1000
)
SELECT image_id,
       status_before,
       if(claim_position IS NULL, download_status, 'in_progress') AS status_after,
       claim_position
FROM ingested LEFT JOIN claims USING (image_id)
WHERE status_after <> status_before
