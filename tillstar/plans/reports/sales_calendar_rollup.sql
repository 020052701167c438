-- Totals at five levels of the calendar.
SELECT
    CASE grouping(sale_year, sale_quarter, sale_month, sale_day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' WHEN 7 THEN 'year' ELSE 'all'
    END AS time_grain,
    sale_year, sale_quarter, sale_month, sale_day,
    count(*) AS sale_count,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue,
    sum(units_sold)::BIGINT AS total_units,
    count(DISTINCT store_id) AS store_count,
    count(DISTINCT product_sku) AS product_count
FROM source_sales
GROUP BY ROLLUP (sale_year, sale_quarter, sale_month, sale_day)
HAVING count(*) > 0
