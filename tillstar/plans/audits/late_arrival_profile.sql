-- Per store, the days between a sale and its first landing.
WITH first_landings AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id) = 1
), dated AS (
    SELECT *,
        CASE WHEN sale_year BETWEEN 1 AND 9999 THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM first_landings
), lags AS (
    SELECT store_id, (loaded_at::DATE - sale_date)::INTEGER AS lag FROM dated WHERE sale_date IS NOT NULL
)
SELECT store_id, count(*) AS sale_count, count(*) FILTER (lag > 1) AS late_sales,
    list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS median_lag_days,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_days,
    max(lag) AS max_lag_days
FROM lags
GROUP BY store_id
