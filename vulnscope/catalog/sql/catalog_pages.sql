SELECT row_number() OVER (
           ORDER BY image_name, updated_at DESC NULLS LAST, publisher DESC NULLS LAST,
                    created_at DESC NULLS LAST, short_description DESC NULLS LAST,
                    pull_count DESC NULLS LAST
       ) - 1 AS row_offset,
       row_offset // 100000 AS page,
       *
FROM source_catalog
WHERE image_name IS NOT NULL
