SELECT image_name, attempted_at, outcome, reject_reason FROM {{attempt_outcomes}}
