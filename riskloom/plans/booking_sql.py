"""Reference SQL (DuckDB dialect) for the deterministic booking model reports.

Each query reads the raw tables as views named after them and returns the
same rows and columns as the Spark job of the same name.
"""

# Seasonal room-rate baseline: errors overall (decile 0) and per prediction decile.
REGRESSION_METRICS_SQL = """
WITH b AS (
    SELECT booking_id, hotel, arrival_date_month, adr
    FROM (SELECT *, row_number() OVER (PARTITION BY booking_id) AS rn FROM hotel_bookings)
    WHERE rn = 1 AND adr > 0 AND hotel IS NOT NULL AND arrival_date_month IS NOT NULL
), s AS (
    SELECT booking_id, adr,
           avg(adr) OVER (PARTITION BY hotel, arrival_date_month) AS prediction
    FROM b
), r AS (
    SELECT *, prediction - adr AS residual,
           ntile(10) OVER (ORDER BY prediction, booking_id) AS decile
    FROM s
)
SELECT 0 AS decile,
       avg(residual * residual) AS mse,
       sqrt(avg(residual * residual)) AS rmse,
       sqrt(avg(power(ln(1 + greatest(prediction, 0)) - ln(1 + adr), 2))) AS rmsle,
       quantile_cont(abs(residual), 0.99) AS q99_abs_residual,
       CAST(NULL AS DOUBLE) AS mean_pred,
       CAST(NULL AS DOUBLE) AS mean_actual
FROM r
UNION ALL
SELECT decile, NULL, NULL, NULL, NULL, avg(prediction), avg(adr)
FROM r
GROUP BY decile
"""
