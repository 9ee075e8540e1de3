SELECT vulnerability_name,
       max(smoothed_percentage) FILTER (weeks_ago = 0) AS latest_percentage,
       max(smoothed_percentage) FILTER (weeks_ago = 52) AS earlier_percentage,
       max(smoothed_percentage) AS peak_percentage
FROM {{smoothed_weeks}}
GROUP BY vulnerability_name
