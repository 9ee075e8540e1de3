SELECT bin, lower_edge AS lower_day, upper_edge AS upper_day, image_count
FROM {{plotted_bins}}
WHERE series = 'created'
