WITH counted AS (
    SELECT image_id, sum(i)::BIGINT AS i, sum(f)::BIGINT AS f, sum(s)::BIGINT AS s
    FROM (
        SELECT image_id, 1 AS i, 0 AS f, 0 AS s FROM images
        UNION ALL SELECT image_id, 0, 1, 0 FROM image_vulnerabilities
        UNION ALL SELECT image_id, 0, 0, 1 FROM scan_metadata
    )
    GROUP BY image_id
),
listed AS (SELECT image_name FROM source_catalog WHERE image_name IS NOT NULL),
judged AS (
    SELECT *,
           CASE WHEN i = 0 THEN 'deleted'
                WHEN download_status <> 'in_progress' AND EXISTS (FROM listed)
                     AND image_name NOT IN (FROM listed) THEN 'unlisted' END AS reason
    FROM counted LEFT JOIN images USING (image_id)
)
SELECT image_id,
       image_name,
       reason,
       if(reason IS NULL, i, 0) AS kept_images,
       if(reason IS NULL, f, 0) AS kept_findings,
       if(reason IS NULL, s, 0) AS kept_scans,
       i - kept_images AS archived_images,
       f - kept_findings AS archived_findings,
       s - kept_scans AS archived_scans
FROM judged
