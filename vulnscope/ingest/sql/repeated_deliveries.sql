SELECT image_name, attempted_at, count(*) AS deliveries
FROM scan_attempts
GROUP BY image_name, attempted_at
HAVING deliveries > 1
