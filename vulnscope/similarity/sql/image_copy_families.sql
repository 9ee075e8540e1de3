WITH RECURSIVE links AS (
    SELECT image_id AS a, min(image_id) OVER (PARTITION BY image_size, pairs) AS b
    FROM {{finding_sets}}
    WHERE image_size IS NOT NULL
    UNION
    SELECT image_id,
           min(image_id) OVER (PARTITION BY string_split(image_name, '/')[-1], short_description)
    FROM images
    WHERE short_description <> ''
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT image_id, image_id AS origin FROM images
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = image_id WHERE origin < b
)
SELECT image_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY image_id
