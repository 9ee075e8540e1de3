SELECT min(image_id) AS first_image_id,
       count(*) AS image_count,
       len(pairs) AS set_size,
       count(DISTINCT publisher) AS publisher_count,
       sum(pulls)::BIGINT AS total_pulls
FROM {{finding_sets}}
GROUP BY pairs
HAVING count(*) > 1
