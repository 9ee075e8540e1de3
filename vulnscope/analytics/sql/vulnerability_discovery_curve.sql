WITH first_scans AS (
    SELECT image_id, min(scanned_at)::DATE AS scan_day FROM scan_metadata GROUP BY image_id
),
discoveries AS (
    SELECT min(scan_day) AS found_on
    FROM image_vulnerabilities JOIN first_scans USING (image_id)
    GROUP BY vulnerability_id
)
SELECT scan_day,
       count(*) AS new_images,
       (SELECT count(*) FROM discoveries WHERE found_on = scan_day) AS new_vulnerabilities,
       (sum(count(*)) OVER (ORDER BY scan_day))::BIGINT AS cumulative_images,
       (SELECT count(*) FROM discoveries WHERE found_on <= scan_day) AS cumulative_vulnerabilities
FROM first_scans
GROUP BY scan_day
