SELECT severity,
       severity_rank,
       count(*) AS vulnerability_count,
       100 * count(*) / sum(count(*)) OVER () AS percentage
FROM {{ranked_vulnerabilities}}
GROUP BY severity, severity_rank
