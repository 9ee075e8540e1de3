WITH days AS (
    SELECT unnest(range(min(scanned_at)::DATE, max(scanned_at)::DATE + 1, INTERVAL 1 DAY))::DATE
        AS as_of_day
    FROM scan_metadata
),
known AS (
    SELECT *
    FROM days JOIN scan_metadata ON scanned_at::DATE <= as_of_day
    QUALIFY row_number() OVER (PARTITION BY as_of_day, image_id ORDER BY scanned_at DESC) = 1
)
SELECT as_of_day,
       count(*) AS known_images,
       count(*) FILTER (total_vulnerabilities = 0) AS clean_images,
       count(*) FILTER (critical_count > 0) AS critical_images,
       sum(total_vulnerabilities)::BIGINT AS total_matches,
       sum(critical_count)::BIGINT AS critical_matches
FROM known
GROUP BY as_of_day
