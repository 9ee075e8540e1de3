SELECT (SELECT count(image_name) FROM source_catalog) AS named_rows,
       count(*) FILTER (change_type = 'new') AS new_images,
       count(*) FILTER (change_type = 'changed') AS changed_images,
       count(*) FILTER (change_type = 'unchanged') AS unchanged_images,
       count(*) FILTER (change_type = 'unlisted') AS unlisted_images
FROM {{catalog_changes}}
