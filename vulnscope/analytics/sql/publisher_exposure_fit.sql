WITH points AS (
    SELECT *,
           ln(if(total_vulnerabilities > 0, image_count, NULL)) AS x,
           ln(nullif(total_vulnerabilities, 0)) AS y
    FROM {{publisher_exposure}}
)
SELECT * EXCLUDE (x, y),
       if(count(DISTINCT x) OVER () > 1, regr_slope(y, x) OVER (), NULL) AS slope,
       if(count(DISTINCT x) OVER () > 1, regr_intercept(y, x) OVER (), NULL) AS intercept,
       exp(intercept + slope * ln(image_count)) AS fitted
FROM points
