-- The business keys of current sales that are not in upper case or have outer spaces.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), mentions (dimension_name, business_key, revenue) AS (
    SELECT 'transaction', transaction_id, revenue FROM sales
    UNION ALL SELECT 'product', product_sku, revenue FROM sales
    UNION ALL SELECT 'store', store_id, revenue FROM sales
    UNION ALL SELECT 'vendor', vendor_id, revenue FROM sales
), spellings AS (
    SELECT dimension_name, business_key, count(*) AS sale_count,
        coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue,
        translate(trim(business_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain_key
    FROM mentions
    GROUP BY dimension_name, business_key
)
SELECT stray.*, coalesce(plain.sale_count, 0) AS plain_key_sales
FROM spellings AS stray
LEFT JOIN spellings AS plain ON plain.dimension_name = stray.dimension_name AND plain.business_key = stray.plain_key
WHERE stray.business_key <> stray.plain_key
