SELECT publisher, count(*) AS image_count, sum(findings)::BIGINT AS total_vulnerabilities
FROM {{counted_images}}
GROUP BY publisher
