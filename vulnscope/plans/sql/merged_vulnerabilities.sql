-- The vulnerabilities after ingestion, with a null in place of each new id.
SELECT *, false AS is_new FROM vulnerabilities
UNION ALL
SELECT NULL, vulnerability_name, first(severity ORDER BY attempted_at, image_name, pos), true
FROM {{stored_matches}} ANTI JOIN vulnerabilities USING (vulnerability_name)
WHERE vulnerability_name IS NOT NULL
GROUP BY vulnerability_name
