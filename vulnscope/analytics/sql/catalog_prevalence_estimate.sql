WITH observed AS (
    SELECT image_id,
           count(*) OVER stratum / count(*) FILTER (download_status = 'success') OVER stratum
               AS weight
    FROM images
    WINDOW stratum AS (PARTITION BY if(pull_count > 0, length(pull_count::VARCHAR), 0))
    QUALIFY download_status = 'success'
)
SELECT vulnerability_name,
       count(*) AS observed_images,
       sum(weight) AS estimated_images,
       100 * sum(weight) / (SELECT sum(weight) FROM observed) AS estimated_percentage
FROM (SELECT DISTINCT image_id, vulnerability_id FROM image_vulnerabilities)
JOIN observed USING (image_id)
JOIN vulnerabilities USING (vulnerability_id)
GROUP BY vulnerability_name
