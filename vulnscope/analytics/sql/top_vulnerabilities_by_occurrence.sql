SELECT row_number() OVER (ORDER BY count(*) DESC, vulnerability_name)::INT AS position,
       vulnerability_name,
       severity,
       count(*) AS occurrence_count
FROM image_vulnerabilities SEMI JOIN images USING (image_id)
JOIN vulnerabilities USING (vulnerability_id)
GROUP BY vulnerability_name, severity
QUALIFY position <= 20
