WITH votes AS (
    SELECT vulnerability_name, v.severity AS stored_severity, m.severity, count(*) AS n
    FROM {{flatten_matches}} m JOIN vulnerabilities v USING (vulnerability_name)
    WHERE m.severity IS NOT NULL
    GROUP BY ALL
)
SELECT vulnerability_name,
       stored_severity,
       sum(n)::BIGINT AS matches,
       (sum(n) FILTER (severity IS DISTINCT FROM stored_severity))::BIGINT AS differing_matches,
       first(severity ORDER BY n DESC, severity) AS commonest_severity
FROM votes
GROUP BY ALL
HAVING differing_matches > 0
