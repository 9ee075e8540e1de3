WITH measured AS (
    SELECT findings,
           unnest(['pull_count', 'image_size', 'created_at', 'updated_at']) AS measure,
           unnest([pull_count, image_size, epoch_us(created_at), epoch_us(updated_at)]) AS x
    FROM {{counted_images}}
    WHERE download_status = 'success'
),
ranked AS (
    SELECT measure,
           rank() OVER (PARTITION BY measure ORDER BY x)
               + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS rank_x,
           rank() OVER (PARTITION BY measure ORDER BY findings)
               + (count(*) OVER (PARTITION BY measure, findings) - 1) / 2 AS rank_y
    FROM measured
    WHERE x IS NOT NULL
)
SELECT measure,
       count(rank_x) AS image_count,
       if(count(DISTINCT rank_x) > 1 AND count(DISTINCT rank_y) > 1, corr(rank_x, rank_y), NULL)
           AS spearman
FROM (SELECT unnest(['pull_count', 'image_size', 'created_at', 'updated_at']) AS measure)
LEFT JOIN ranked USING (measure)
GROUP BY measure
