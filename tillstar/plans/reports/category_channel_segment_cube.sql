-- Totals for every subset of category, channel and segment.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
)
SELECT grouping(category, sales_channel, customer_segment)::INTEGER AS subtotal_code,
    category, sales_channel, customer_segment,
    count(*) AS sale_count,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units,
    avg(discount_applied) AS mean_discount
FROM sales
GROUP BY CUBE (category, sales_channel, customer_segment)
HAVING count(*) > 0
