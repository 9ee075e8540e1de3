SELECT * EXCLUDE (position) FROM {{weekly_cells}} WHERE position <= 5
