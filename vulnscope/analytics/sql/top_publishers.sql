SELECT row_number() OVER (ORDER BY image_count DESC, publisher NULLS LAST)::INT AS position,
       publisher,
       image_count
FROM {{publisher_totals}}
QUALIFY position <= 10
