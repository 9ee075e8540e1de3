-- The images that have findings, each with the sorted list of them.
SELECT *
FROM {{counted_images}} JOIN (
    SELECT image_id, list_sort(list([vulnerability_id, package_id])) AS pairs
    FROM image_vulnerabilities
    GROUP BY image_id
) USING (image_id)
