-- The packages after ingestion, with a null in place of each new id.
SELECT *, false AS is_new FROM packages
UNION ALL
SELECT DISTINCT NULL, package_name, package_version, true
FROM {{stored_matches}} ANTI JOIN packages USING (package_name, package_version)
WHERE package_name IS NOT NULL AND package_version IS NOT NULL
