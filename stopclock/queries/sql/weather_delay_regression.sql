-- Each slope is that of the delay on what the other regressor leaves unexplained.
WITH observed AS (
    SELECT station_code, difference_minutes AS y, temperature AS t, precipitation AS p
    FROM $served_arrivals JOIN $daily_weather USING (station_code, departure_date)
    WHERE y BETWEEN -15 AND 90 AND t IS NOT NULL AND p IS NOT NULL
), residuals AS (
    SELECT *,
           t - p * nullif(regr_slope(t, p) OVER station, 'NaN') AS t_alone,
           p - t * nullif(regr_slope(p, t) OVER station, 'NaN') AS p_alone
    FROM observed
    WINDOW station AS (PARTITION BY station_code)
), fits AS (
    SELECT station_code,
           count(*) AS arrivals,
           count(DISTINCT t) > 1 AND count(DISTINCT p) > 1 AND 1 - regr_r2(t, p) > 1e-12
               AS is_unique,
           if(is_unique, regr_slope(y, t_alone), NULL) AS per_degree,
           if(is_unique, regr_slope(y, p_alone), NULL) AS per_mm,
           avg(y) - per_degree * avg(t) - per_mm * avg(p) AS intercept,
           (per_degree * covar_pop(y, t) + per_mm * covar_pop(y, p)) / nullif(var_pop(y), 0)
               AS r_squared
    FROM residuals
    GROUP BY station_code
)
SELECT station_code, arrivals, intercept, per_degree, per_mm, r_squared
FROM fits
WHERE arrivals >= 50
