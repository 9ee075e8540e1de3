SELECT row_number() OVER (ORDER BY total_vulnerabilities DESC, publisher NULLS LAST)::INT
           AS position,
       *
FROM {{publisher_totals}}
QUALIFY position <= 50
