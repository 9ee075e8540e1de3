SELECT publisher,
       count(*) AS image_count,
       count(*) FILTER (download_status = 'success') AS succeeded_images,
       count(*) FILTER (download_status IN ('manifest_unknown', 'download_failed', 'scan_failed'))
           AS failed_images,
       sum(if(download_status = 'success', findings, 0))::BIGINT AS findings,
       (
           SELECT count(DISTINCT vulnerability_id)
           FROM image_vulnerabilities JOIN images i USING (image_id)
           WHERE i.download_status = 'success' AND i.publisher IS NOT DISTINCT FROM c.publisher
       ) AS vulnerability_count,
       count(*) FILTER (download_status = 'success' AND critical) AS critical_images,
       median(findings) FILTER (download_status = 'success') AS median_findings
FROM {{counted_images}} c
GROUP BY publisher
