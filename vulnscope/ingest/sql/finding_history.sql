-- Runs of consecutive observations of an image that hold a vulnerability in a package name.
WITH steps AS (
    SELECT image_id, image_name, attempted_at,
           row_number() OVER (PARTITION BY image_id ORDER BY attempted_at) AS step
    FROM {{attempt_outcomes}} o
    WHERE outcome = 'success' AND NOT EXISTS (
        SELECT 1 FROM scan_metadata s WHERE s.image_id = o.image_id AND scanned_at >= attempted_at
    )
),
sightings AS (
    SELECT image_id, vulnerability_name, package_name, 0 AS step
    FROM image_vulnerabilities
    JOIN images USING (image_id)
    JOIN vulnerabilities USING (vulnerability_id)
    JOIN packages USING (package_id)
    UNION
    SELECT image_id, vulnerability_name, package_name, step
    FROM steps JOIN {{flatten_matches}} USING (image_name, attempted_at)
    WHERE vulnerability_name IS NOT NULL
      AND package_name IS NOT NULL
      AND package_version IS NOT NULL
),
islands AS (
    SELECT *, step - row_number() OVER exposure AS island
    FROM sightings
    WINDOW exposure AS (PARTITION BY image_id, vulnerability_name, package_name ORDER BY step)
),
runs AS (
    SELECT image_id, vulnerability_name, package_name, min(step) AS low, max(step) AS high
    FROM islands
    GROUP BY image_id, vulnerability_name, package_name, island
)
SELECT r.image_id,
       vulnerability_name,
       package_name,
       (row_number() OVER exposure)::INTEGER AS episode,
       opened.attempted_at AS opened_at,
       seen.attempted_at AS last_seen_at,
       closed.attempted_at AS closed_at
FROM runs r
LEFT JOIN steps opened ON opened.image_id = r.image_id AND opened.step = low
LEFT JOIN steps seen ON seen.image_id = r.image_id AND seen.step = high
LEFT JOIN steps closed ON closed.image_id = r.image_id AND closed.step = high + 1
WINDOW exposure AS (PARTITION BY r.image_id, vulnerability_name, package_name ORDER BY low)
