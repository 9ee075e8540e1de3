SELECT DISTINCT severity, severity_rank FROM {{ranked_vulnerabilities}}
