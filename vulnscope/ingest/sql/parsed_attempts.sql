-- Each distinct attempt with its report as JSON, if it is valid, and whether it is well-formed.
WITH attempts AS (
    SELECT DISTINCT *, CASE WHEN json_valid(report_json) THEN json(report_json) END AS report
    FROM scan_attempts
)
SELECT *,
       coalesce(pull_exit_code = 0 AND scan_exit_code = 0, false) AS finished,
       coalesce(
           json_type(report) = 'OBJECT' AND report::VARCHAR <> '{}'
           AND coalesce(json_type(report, '$.source'), 'OBJECT') = 'OBJECT'
           AND coalesce(json_type(report, '$.source.target'), 'OBJECT') = 'OBJECT'
           AND coalesce(json_type(report, '$.source.target.imageSize'), 'NULL')
               IN ('NULL', 'BIGINT', 'UBIGINT')
           AND coalesce(json_type(report, '$.matches'), 'ARRAY') = 'ARRAY'
           AND len([
               m FOR m IN json_extract(report, '$.matches[*]') IF NOT (
                   json_type(m) = 'OBJECT'
                   AND list_has_all(['OBJECT'], json_type(m, [
                       '$.vulnerability', '$.vulnerability.fix', '$.artifact'
                   ]))
                   AND list_has_all(['VARCHAR', 'NULL'], json_type(m, [
                       '$.vulnerability.id', '$.vulnerability.severity',
                       '$.vulnerability.fix.state', '$.artifact.name', '$.artifact.version'
                   ]))
               )
           ]) = 0,
           false
       ) AS well_formed,
       if(well_formed, try_cast(report ->> '$.source.target.imageSize' AS BIGINT), NULL)
           AS image_size,
       if(well_formed, json_extract(report, '$.matches[*]'), NULL) AS matches
FROM attempts
