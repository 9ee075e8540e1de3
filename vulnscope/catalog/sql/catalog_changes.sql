WITH compared AS (
    SELECT image_name,
           i.image_name IS NOT NULL AS is_stored,
           l.image_name IS NOT NULL AS is_listed,
           concat_ws(',',
               if(l.publisher IS DISTINCT FROM i.publisher, 'publisher', NULL),
               if(l.created_at IS DISTINCT FROM i.created_at, 'created_at', NULL),
               if(l.updated_at IS DISTINCT FROM i.updated_at, 'updated_at', NULL),
               if(l.short_description IS DISTINCT FROM i.short_description,
                  'short_description', NULL),
               if(l.pull_count IS DISTINCT FROM i.pull_count, 'pull_count', NULL)) AS differing,
           l.pull_count - i.pull_count AS pull_delta,
           coalesce(l.updated_at > i.last_scanned, false) AS rescan_due
    FROM images i FULL JOIN {{winning_listings}} l USING (image_name)
)
SELECT image_name,
       CASE WHEN NOT is_stored THEN 'new'
            WHEN NOT is_listed THEN 'unlisted'
            WHEN differing <> '' THEN 'changed'
            ELSE 'unchanged' END AS change_type,
       if(change_type = 'changed', differing, NULL) AS changed_columns,
       pull_delta,
       rescan_due
FROM compared
