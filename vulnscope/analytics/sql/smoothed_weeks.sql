-- The smoothed value of every vulnerability in every listed week, from the full grid.
WITH cells AS (SELECT * FROM {{weekly_cells}}),
grid AS (
    SELECT *,
           unnest((SELECT list(week) FROM {{weekly_scanned_images}} WHERE week IS NOT NULL)) AS week
    FROM (SELECT DISTINCT position, vulnerability_name FROM cells)
)
SELECT week,
       position,
       vulnerability_name,
       count(*) OVER (PARTITION BY position) - row_number() OVER series AS weeks_ago,
       if(row_number() OVER series > 1,
          avg(coalesce(masked_percentage, 0)) OVER (series ROWS 51 PRECEDING),
          NULL) AS smoothed_percentage
FROM grid LEFT JOIN cells USING (week, position, vulnerability_name)
WINDOW series AS (PARTITION BY position ORDER BY week)
