WITH merged AS (SELECT * FROM {{merged_images}})
SELECT * FROM (
    WITH images AS (SELECT * FROM merged),
    affected AS (
        SELECT vulnerability_name, image_id, true AS earlier
        FROM image_vulnerabilities JOIN vulnerabilities USING (vulnerability_id)
        UNION ALL
        SELECT vulnerability_name, image_id, false FROM {{merge_findings}}
    )
    SELECT vulnerability_name,
           count(DISTINCT image_id) FILTER (earlier) AS affected_before,
           count(DISTINCT image_id) AS affected_after,
           100 * affected_before / (SELECT nullif(count(*), 0) FROM images WHERE is_scanned)
               AS percentage_before,
           100 * affected_after
               / (SELECT nullif(count(*), 0) FROM {{ingest_scan_attempts}} WHERE is_scanned)
               AS percentage_after
    FROM affected
    GROUP BY vulnerability_name
)
