-- Each incoming member beside the stored one.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), store_names AS (
    SELECT store_id, store_name
    FROM sales
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY store_name IS NULL,
            sale_year DESC NULLS LAST, sale_month DESC NULLS LAST, sale_day DESC NULLS LAST, transaction_id DESC
    ) = 1
), members (dimension_name, business_key, value) AS (
    SELECT 'product', product_sku, split_part(product_sku, '-', 1) FROM sales WHERE product_sku IS NOT NULL
    UNION SELECT 'store', store_id, store_name FROM store_names
    UNION SELECT 'vendor', vendor_id, NULL FROM sales WHERE vendor_id IS NOT NULL
    UNION SELECT 'transaction', transaction_id, NULL FROM sales
), known (dimension_name, stored_key, business_key, stored_value) AS (
    SELECT 'product', * FROM dim_product
    UNION ALL SELECT 'store', * FROM dim_store
    UNION ALL SELECT 'vendor', *, NULL FROM dim_vendor
    UNION ALL SELECT 'transaction', *, NULL FROM dim_transaction
)
SELECT dimension_name, business_key, stored_key, stored_value, value AS incoming_value,
    CASE
        WHEN stored_key IS NULL THEN 'new'
        WHEN value IS NOT NULL AND value IS DISTINCT FROM stored_value THEN 'changed'
        ELSE 'unchanged'
    END AS change_kind
FROM members LEFT JOIN known USING (dimension_name, business_key)
QUALIFY row_number() OVER (PARTITION BY dimension_name, business_key ORDER BY stored_key) = 1
