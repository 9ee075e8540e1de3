WITH RECURSIVE nodes AS (
    SELECT row_number() OVER () AS attempt, '$' AS json_path, report AS node
    FROM {{parsed_attempts}}
    WHERE report IS NOT NULL
    UNION ALL
    SELECT attempt,
           json_path || unnest(if(
               json_type(node) = 'OBJECT',
               ['.' || name FOR name IN json_keys(node)],
               ['[]' FOR place IN range(json_array_length(node)::BIGINT)]
           )),
           unnest(if(json_type(node) = 'OBJECT', node -> '$.*', node -> '$[*]'))
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT json_path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
       count(*) AS occurrences,
       count(DISTINCT attempt) AS reports
FROM nodes
GROUP BY ALL
