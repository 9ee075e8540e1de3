WITH images AS (
    SELECT image_name, row_number() OVER (ORDER BY image_name) AS image_id FROM {{winning_listings}}
),
found AS (
    SELECT vulnerability_name,
           first(severity ORDER BY attempted_at, image_name, pos) AS severity,
           count(DISTINCT image_id)
               FILTER (package_name IS NOT NULL AND package_version IS NOT NULL)
               AS affected_images,
           (SELECT count(DISTINCT image_id) FROM {{attempt_outcomes}} WHERE outcome <> 'rejected')
               AS total_scanned_images
    FROM {{stored_matches}}
    WHERE vulnerability_name IS NOT NULL
    GROUP BY vulnerability_name
)
SELECT row_number() OVER (ORDER BY affected_images DESC, vulnerability_name)::INT AS position,
       *,
       100 * affected_images / total_scanned_images AS percentage
FROM found
WHERE affected_images > 0
QUALIFY position <= 20
