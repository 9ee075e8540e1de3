WITH assessed AS (
    SELECT image_id, image_name, pull_count, last_scanned,
           CASE WHEN updated_at > last_scanned THEN 'pushed'
                WHEN download_status IN ('download_failed', 'scan_failed') THEN 'failed'
                WHEN download_status = 'success'
                     AND (SELECT max(last_scanned)::DATE FROM images) - last_scanned::DATE > 90
                    THEN 'outdated' END AS reason
    FROM {{merged_images}}
    WHERE is_scanned
)
SELECT row_number() OVER (
           ORDER BY reason <> 'pushed', reason <> 'failed', coalesce(pull_count, 0) DESC, image_name
       ) AS position,
       *
FROM assessed
WHERE reason IS NOT NULL
