WITH population AS (SELECT * FROM {{counted_images}} WHERE download_status = 'success')
SELECT vulnerability_name,
       count(*) AS affected_images,
       100 * count(*) / (SELECT count(*) FROM population) AS percentage,
       sum(pulls)::BIGINT AS affected_pulls,
       100 * sum(pulls) / (SELECT nullif(sum(pulls), 0) FROM population) AS pull_percentage
FROM (SELECT DISTINCT image_id, vulnerability_id FROM image_vulnerabilities)
JOIN population USING (image_id)
JOIN vulnerabilities USING (vulnerability_id)
GROUP BY vulnerability_name
