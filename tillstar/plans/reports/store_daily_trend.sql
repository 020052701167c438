-- Each store's revenue per day with its trailing totals.
WITH dated AS (
    SELECT *,
        CASE WHEN sale_year BETWEEN 1 AND 9999 THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM source_sales
), days AS (
    SELECT store_id, sale_date, sum(revenue)::DECIMAL(20, 2) AS day_revenue
    FROM dated
    WHERE sale_date IS NOT NULL
    GROUP BY store_id, sale_date
)
SELECT *,
    (sum(day_revenue) OVER (store RANGE BETWEEN 6 PRECEDING AND CURRENT ROW))::DECIMAL(20, 2) AS revenue_7d,
    (sum(day_revenue) OVER (store RANGE BETWEEN 27 PRECEDING AND CURRENT ROW))::DECIMAL(20, 2) AS revenue_28d,
    (sum(day_revenue) OVER (PARTITION BY store_id, year(sale_date) ORDER BY sale_date))::DECIMAL(20, 2) AS revenue_ytd,
    (sum(day_revenue) OVER (store RANGE BETWEEN 364 PRECEDING AND 364 PRECEDING))::DECIMAL(20, 2) AS revenue_year_ago
FROM days
WINDOW store AS (PARTITION BY store_id ORDER BY sale_date - DATE '1970-01-01')
