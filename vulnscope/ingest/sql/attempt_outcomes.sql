-- Each distinct attempt with its image's id, its parsed report and what came of it.
WITH assessed AS (
    SELECT a.*,
           i.image_id,
           CASE WHEN pull_exit_code <> 0 AND contains(pull_stderr, 'manifest unknown')
                    THEN 'manifest_unknown'
                WHEN pull_exit_code <> 0 THEN 'download_failed'
                WHEN NOT finished THEN 'scan_failed'
                WHEN report IS NULL THEN 'invalid_json'
                WHEN report::VARCHAR IN ('{}', '[]', 'null', 'false', '0', '""') THEN 'scan_failed'
                WHEN NOT well_formed THEN 'bad_structure'
                WHEN i.image_id IS NULL THEN 'unknown_image'
                ELSE 'success' END AS verdict
    FROM {{parsed_attempts}} a LEFT JOIN images i USING (image_name)
)
SELECT *,
       if(verdict IN ('invalid_json', 'bad_structure', 'unknown_image'), verdict, NULL)
           AS reject_reason,
       if(reject_reason IS NULL, verdict, 'rejected') AS outcome
FROM assessed
