-- Each store's five best products of each year.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), totals AS (
    SELECT store_id, sale_year, product_sku,
        coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue, coalesce(sum(units_sold), 0)::BIGINT AS total_units
    FROM sales
    WHERE store_id IS NOT NULL AND sale_year IS NOT NULL AND product_sku IS NOT NULL
    GROUP BY store_id, sale_year, product_sku
)
SELECT store_id, sale_year, row_number() OVER best_first::INTEGER AS list_position,
    product_sku, total_revenue, total_units
FROM totals
WINDOW best_first AS (PARTITION BY store_id, sale_year ORDER BY total_revenue DESC, product_sku)
QUALIFY list_position <= 5
