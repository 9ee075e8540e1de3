WITH has AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS reach, count(DISTINCT image_id) OVER () AS n
    FROM (
        SELECT DISTINCT image_id, vulnerability_name AS name
        FROM image_vulnerabilities JOIN vulnerabilities USING (vulnerability_id)
    )
    QUALIFY reach * 50 >= n
)
SELECT a.name AS name_a,
       b.name AS name_b,
       a.reach AS images_a,
       b.reach AS images_b,
       count(*) AS images_both,
       count(*) / (a.reach + b.reach - count(*)) AS jaccard,
       a.n * count(*) / (a.reach * b.reach) AS lift
FROM has a JOIN has b ON a.image_id = b.image_id AND a.name < b.name
GROUP BY a.name, b.name, a.reach, b.reach, a.n
HAVING count(*) >= 2 AND count(*) * 50 >= a.n
