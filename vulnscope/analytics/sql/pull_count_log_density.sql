SELECT series AS cohort, point, pow(10, g) AS grid_pulls, density
FROM {{plotted_curves}}
WHERE series <> 'created'
