WITH sample AS (SELECT * FROM {{plotted_values}}),
axes AS (
    SELECT series, count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(n, -0.2) AS h
    FROM sample
    GROUP BY series
    HAVING lo < hi
),
grid AS (
    SELECT *, lo + point * (hi - lo) / 199 AS g
    FROM (SELECT *, unnest(range(200))::INT AS point FROM axes)
)
SELECT series, point, g, n, hi - lo AS span,
       avg(exp(-pow((g - x) / h, 2) / 2) / sqrt(2 * pi()) / h) AS density
FROM grid JOIN sample USING (series)
GROUP BY ALL
