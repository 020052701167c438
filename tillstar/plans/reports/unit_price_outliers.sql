-- The sales priced above three times their product's median, or below a third of it.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), priced AS (
    SELECT transaction_id, product_sku,
        (((revenue * 200)::BIGINT // units_sold + 1) // 2 * 0.01)::DECIMAL(10, 2) AS unit_price
    FROM sales
    WHERE product_sku IS NOT NULL AND revenue > 0 AND units_sold > 0
), medians AS (
    SELECT product_sku,
        list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price, count(*) AS sku_sales
    FROM priced
    GROUP BY product_sku
)
SELECT *, CASE WHEN unit_price > 3 * median_price THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN medians USING (product_sku)
WHERE sku_sales >= 5 AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)
