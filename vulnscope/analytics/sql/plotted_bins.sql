WITH sample AS (SELECT * FROM {{plotted_values}}),
axes AS (
    SELECT series,
           count(*) AS n,
           if(min(x) = max(x), min(x) - 0.5, min(x)) AS lo,
           if(min(x) = max(x), max(x) + 0.5, max(x)) AS hi,
           (hi - lo) / 50 AS width
    FROM sample
    GROUP BY series
),
binned AS (
    SELECT series, least(floor((x - lo) / width), 49)::INT AS bin, x
    FROM sample JOIN axes USING (series)
)
SELECT series,
       bin,
       lo + bin * width AS lower_edge,
       lo + (bin + 1) * width AS upper_edge,
       count(x) AS image_count,
       count(x) / (n * width) AS density
FROM (SELECT *, unnest(range(50))::INT AS bin FROM axes) LEFT JOIN binned USING (series, bin)
GROUP BY series, bin, lo, width, n
