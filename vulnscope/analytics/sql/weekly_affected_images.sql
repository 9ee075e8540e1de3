SELECT week, vulnerability_name, affected_images FROM {{weekly_reach}} WHERE position <= 5
