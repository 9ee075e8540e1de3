WITH outcomes AS (SELECT image_id, attempted_at, outcome, image_size FROM {{attempt_outcomes}}),
new_status AS (
    SELECT image_id, attempted_at, outcome
    FROM outcomes JOIN images USING (image_id)
    WHERE outcome <> 'rejected' AND (last_scanned IS NULL OR last_scanned < attempted_at)
    QUALIFY attempted_at = max(attempted_at) OVER (PARTITION BY image_id)
),
new_size AS (
    SELECT image_id, image_size, true AS resized
    FROM outcomes o
    WHERE outcome = 'success' AND NOT EXISTS (
        SELECT 1 FROM scan_metadata s WHERE s.image_id = o.image_id AND scanned_at >= attempted_at
    )
    QUALIFY attempted_at = max(attempted_at) OVER (PARTITION BY image_id)
),
all_findings AS (
    SELECT image_id FROM image_vulnerabilities UNION ALL SELECT image_id FROM {{merge_findings}}
)
SELECT image_id,
       image_name,
       coalesce(outcome, download_status) AS download_status,
       is_scanned OR outcome IS NOT NULL AS is_scanned,
       coalesce(attempted_at, last_scanned) AS last_scanned,
       if(resized, new_size.image_size, i.image_size) AS image_size,
       (SELECT count(*) FROM all_findings f WHERE f.image_id = i.image_id) AS findings,
       coalesce(scans, 0) AS scans
FROM images i
LEFT JOIN new_status USING (image_id)
LEFT JOIN new_size USING (image_id)
LEFT JOIN (SELECT image_id, count(*) AS scans FROM {{append_scan_history}} GROUP BY image_id)
    USING (image_id)
