WITH sets AS (
    SELECT image_id, list_sort(list(DISTINCT package_id)) AS items
    FROM image_vulnerabilities
    GROUP BY image_id
),
bases AS (
    SELECT min(image_id) AS base_id, items AS base_items
    FROM sets
    GROUP BY items
    HAVING count(*) >= 2 AND count(*) * 1000 >= (SELECT count(*) FROM sets)
),
chosen AS (
    SELECT *
    FROM sets LEFT JOIN bases ON list_has_all(items, base_items)
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY len(base_items) DESC, base_id) = 1
)
SELECT image_id,
       base_id,
       count(*) FILTER (list_contains(base_items, package_id)) AS inherited_findings,
       count(*) - inherited_findings AS own_findings
FROM image_vulnerabilities JOIN chosen USING (image_id)
GROUP BY image_id, base_id
