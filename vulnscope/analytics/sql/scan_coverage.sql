SELECT count(*) FILTER (is_scanned) AS scanned_images,
       count(*) AS total_images,
       100 * scanned_images / nullif(total_images, 0) AS percent_scanned,
       (SELECT sum(total_vulnerabilities)::BIGINT FROM scan_metadata) AS total_matches,
       (SELECT sum(total_vulnerabilities) FROM scan_metadata) / nullif(scanned_images, 0)
           AS matches_per_scanned_image
FROM images
