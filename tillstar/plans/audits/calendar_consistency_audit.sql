-- The sales whose date columns contradict the calendar, each other or their landing.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), dated AS (
    SELECT *,
        CASE WHEN sale_year BETWEEN 1 AND 9999 THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM sales
)
SELECT transaction_id, sale_year, sale_month, sale_day, sale_quarter,
    sale_date IS NULL AS no_real_date,
    sale_month BETWEEN 1 AND 12 AND sale_quarter <> (sale_month::BIGINT + 2) // 3 AS wrong_quarter,
    coalesce(sale_date > loaded_at::DATE, false) AS after_landing
FROM dated
WHERE sale_year IS NOT NULL AND sale_month IS NOT NULL AND sale_day IS NOT NULL AND sale_quarter IS NOT NULL
    AND (no_real_date OR wrong_quarter OR after_landing)
