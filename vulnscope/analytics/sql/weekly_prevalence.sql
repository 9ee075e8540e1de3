SELECT week,
       vulnerability_name,
       coalesce(affected_images, 0) AS affected_images,
       total_images,
       100 * coalesce(affected_images, 0) / total_images AS percentage
FROM {{weekly_scanned_images}} LEFT JOIN {{weekly_affected_images}} USING (week)
