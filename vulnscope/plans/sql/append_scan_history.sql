SELECT *, false AS is_new FROM scan_metadata
UNION ALL
SELECT *, true
FROM (
    SELECT image_id, attempted_at AS scanned_at, t.* EXCLUDE (image_name, attempted_at, image_size)
    FROM {{scan_severity_tally}} t JOIN images USING (image_name)
) ANTI JOIN scan_metadata USING (image_id, scanned_at)
