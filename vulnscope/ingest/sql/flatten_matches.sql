SELECT image_name,
       attempted_at,
       (place - 1)::INT AS pos,
       m ->> '$.vulnerability.id' AS vulnerability_name,
       m ->> '$.vulnerability.severity' AS severity,
       m ->> '$.artifact.name' AS package_name,
       m ->> '$.artifact.version' AS package_version,
       m ->> '$.vulnerability.fix.state' AS fix_state
FROM (
    SELECT image_name, attempted_at, unnest(matches) AS m, generate_subscripts(matches, 1) AS place
    FROM {{parsed_attempts}}
    WHERE finished AND well_formed
)
