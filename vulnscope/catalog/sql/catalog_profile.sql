WITH named AS (SELECT * FROM source_catalog WHERE image_name IS NOT NULL),
names AS (
    SELECT image_name,
           count(*) AS variants,
           count(*) OVER (PARTITION BY translate(
               trim(image_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           )) AS spellings
    FROM (SELECT DISTINCT * FROM named)
    GROUP BY image_name
)
SELECT (SELECT count(*) FROM source_catalog) AS total_rows,
       (SELECT count(*) FROM named) AS named_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM named)) AS distinct_rows,
       (SELECT count(*) FROM names) AS distinct_names,
       (SELECT count(*) FROM names WHERE variants > 1) AS conflicting_names,
       (SELECT count(*) FROM names WHERE spellings > 1) AS lookalike_names,
       (SELECT count(*) FROM named WHERE updated_at < created_at) AS backward_rows
