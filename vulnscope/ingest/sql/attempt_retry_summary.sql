WITH tries AS (
    SELECT image_name,
           outcome = 'success' AS good,
           row_number() OVER (PARTITION BY image_name ORDER BY attempted_at) AS place
    FROM {{attempt_outcomes}}
),
streaks AS (
    SELECT *,
           place - max(if(good, place, 0)) OVER (PARTITION BY image_name ORDER BY place) AS streak
    FROM tries
)
SELECT image_name,
       count(*) AS attempts,
       count(*) FILTER (good) AS successes,
       min(place) FILTER (good) AS tries_to_success,
       max(streak) AS longest_bad_run,
       arg_max(streak, place) AS final_bad_run
FROM streaks
GROUP BY image_name
