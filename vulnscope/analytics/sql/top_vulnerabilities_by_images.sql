SELECT * FROM {{vulnerability_ranking}} WHERE position <= 5
