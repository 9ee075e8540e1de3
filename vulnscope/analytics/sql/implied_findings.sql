WITH expected AS (
    SELECT image_id, vulnerability_id, package_id
    FROM (SELECT DISTINCT image_id, package_id FROM image_vulnerabilities)
    JOIN (SELECT DISTINCT package_id, vulnerability_id FROM image_vulnerabilities)
        USING (package_id)
),
implied AS (
    SELECT * FROM expected
    EXCEPT
    SELECT image_id, vulnerability_id, package_id FROM image_vulnerabilities
)
SELECT image_id,
       stored_findings,
       count(*) AS implied_findings,
       count(DISTINCT vulnerability_id) FILTER (seen IS NULL) AS implied_vulnerabilities
FROM implied
JOIN (SELECT image_id, count(*) AS stored_findings FROM image_vulnerabilities GROUP BY image_id)
    USING (image_id)
LEFT JOIN (SELECT DISTINCT image_id, vulnerability_id, true AS seen FROM image_vulnerabilities)
    USING (image_id, vulnerability_id)
GROUP BY ALL
