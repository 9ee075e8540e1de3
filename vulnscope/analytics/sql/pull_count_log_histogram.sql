SELECT series AS cohort,
       bin,
       pow(10, lower_edge) AS lower_pulls,
       pow(10, upper_edge) AS upper_pulls,
       image_count,
       density
FROM {{plotted_bins}}
WHERE series <> 'created'
