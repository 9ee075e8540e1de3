SELECT point, g AS grid_day, density * n * span / 50 AS scaled_density
FROM {{plotted_curves}}
WHERE series = 'created'
