-- Kaplan-Meier curves, by stored severity, of the episodes whose start is known.
WITH spans AS (
    SELECT coalesce(severity_rank, 7) AS severity_rank,
           (epoch_us(coalesce(closed_at, last_seen_at)) - epoch_us(opened_at)) // 3600000000 AS hours,
           closed_at
    FROM {{finding_history}}
    LEFT JOIN {{ranked_vulnerabilities}} USING (vulnerability_name)
    WHERE opened_at IS NOT NULL
),
endings AS (
    SELECT severity_rank, hours,
           (sum(count(*)) OVER (PARTITION BY severity_rank ORDER BY hours DESC))::BIGINT AS at_risk,
           count(closed_at) AS closed,
           count(*) - count(closed_at) AS censored
    FROM spans
    GROUP BY severity_rank, hours
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY severity_rank ORDER BY hours) AS share_open
FROM endings
