SELECT week, vulnerability_name, smoothed_percentage FROM {{smoothed_weeks}} WHERE position <= 5
