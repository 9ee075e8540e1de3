SELECT *,
       coalesce(list_position(
           ['critical', 'high', 'medium', 'low', 'negligible', 'unknown'], lower(severity)
       ), 7) AS severity_rank
FROM vulnerabilities
