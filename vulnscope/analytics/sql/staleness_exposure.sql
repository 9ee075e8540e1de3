SELECT CASE WHEN last_scanned::DATE < updated_at::DATE THEN 0
            ELSE (last_scanned::DATE - updated_at::DATE) // 365 END::INT AS stale_years,
       count(*) AS image_count,
       avg(findings) AS mean_findings,
       median(findings) AS median_findings,
       100 * avg(critical::INT) AS critical_percent
FROM {{counted_images}}
WHERE download_status = 'success'
GROUP BY ALL
