SELECT 'severity_distribution' AS report, count(*) AS row_count,
       sum(vulnerability_count)::DOUBLE AS total
FROM {{severity_distribution}}
UNION ALL SELECT 'top_vulnerabilities_by_occurrence', count(*), sum(occurrence_count)
FROM {{top_vulnerabilities_by_occurrence}}
UNION ALL SELECT 'vulnerability_prevalence', count(*), sum(affected_images)
FROM {{vulnerability_prevalence}}
UNION ALL SELECT 'vulnerability_trend', count(*), sum(smoothed_percentage)
FROM {{vulnerability_trend}}
UNION ALL SELECT 'publisher_exposure_fit', count(*), sum(fitted)
FROM {{publisher_exposure_fit}}
UNION ALL SELECT 'scan_coverage', count(*), sum(scanned_images)
FROM {{scan_coverage}}
UNION ALL SELECT 'severity_totals', count(*), sum(match_count)
FROM {{severity_totals}}
UNION ALL SELECT 'top_publishers', count(*), sum(image_count)
FROM {{top_publishers}}
UNION ALL SELECT 'creation_histogram', count(*), sum(image_count)
FROM {{creation_histogram}}
UNION ALL SELECT 'creation_density', count(*), sum(scaled_density)
FROM {{creation_density}}
UNION ALL SELECT 'pull_count_stats', count(*), sum(mean_pulls)
FROM {{pull_count_stats}}
UNION ALL SELECT 'pull_count_log_histogram', count(*), sum(image_count)
FROM {{pull_count_log_histogram}}
UNION ALL SELECT 'pull_count_log_density', count(*), sum(density)
FROM {{pull_count_log_density}}
