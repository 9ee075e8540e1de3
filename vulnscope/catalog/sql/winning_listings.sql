SELECT *
FROM source_catalog
WHERE image_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY image_name
    ORDER BY updated_at DESC NULLS LAST, publisher DESC NULLS LAST, created_at DESC NULLS LAST,
             short_description DESC NULLS LAST, pull_count DESC NULLS LAST
) = 1
