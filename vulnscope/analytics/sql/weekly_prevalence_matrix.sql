SELECT week,
       max(percentage) FILTER (position = 1) AS percentage_1,
       max(percentage) FILTER (position = 2) AS percentage_2,
       max(percentage) FILTER (position = 3) AS percentage_3,
       max(percentage) FILTER (position = 4) AS percentage_4,
       max(percentage) FILTER (position = 5) AS percentage_5
FROM {{weekly_scanned_images}} LEFT JOIN {{weekly_cells}} USING (week)
WHERE week IS NOT NULL
GROUP BY week
