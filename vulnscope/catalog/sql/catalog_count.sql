SELECT count(*) AS named_rows FROM source_catalog WHERE image_name IS NOT NULL
