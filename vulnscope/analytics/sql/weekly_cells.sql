-- The present cells of every vulnerability, with its quartiles and without its outliers.
SELECT *,
       if(percentage BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9,
          percentage, NULL) AS masked_percentage
FROM (
    SELECT *,
           quantile_cont(percentage, 0.25) OVER (PARTITION BY position) AS q1,
           quantile_cont(percentage, 0.75) OVER (PARTITION BY position) AS q3
    FROM (
        SELECT week, position, vulnerability_name,
               100 * affected_images / total_images AS percentage
        FROM {{weekly_reach}} JOIN {{weekly_scanned_images}} USING (week)
    )
)
