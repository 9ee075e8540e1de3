WITH RECURSIVE named AS (SELECT * FROM image_vulnerabilities JOIN packages USING (package_id)),
links AS (
    SELECT DISTINCT package_name AS a, min(package_name) OVER (PARTITION BY vulnerability_id) AS b
    FROM named
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT a AS package_name, a AS origin FROM links
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = package_name WHERE origin < b
),
members AS (SELECT package_name, min(origin) AS group_name FROM reached GROUP BY package_name)
SELECT *
FROM members JOIN (
    SELECT group_name,
           count(DISTINCT package_name) AS group_size,
           count(DISTINCT vulnerability_id) AS group_vulnerabilities,
           count(DISTINCT image_id) AS group_images
    FROM named JOIN members USING (package_name)
    GROUP BY group_name
) USING (group_name)
