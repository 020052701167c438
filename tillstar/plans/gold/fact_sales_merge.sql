-- The stored fact after an upsert of the fully keyed sales on all four keys.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), store_keys AS (
    SELECT store_id, min(dim_store_key) AS dim_store_key FROM dim_store GROUP BY store_id
), incoming AS (
    SELECT dim_transaction_key, dim_product_key, dim_store_key, dim_vendor_key, revenue, units_sold
    FROM sales
    JOIN dim_transaction USING (transaction_id)
    JOIN dim_product USING (product_sku)
    JOIN store_keys USING (store_id)
    JOIN dim_vendor USING (vendor_id)
)
SELECT * FROM fact_sales ANTI JOIN incoming USING (dim_transaction_key, dim_product_key, dim_store_key, dim_vendor_key)
UNION ALL
SELECT incoming.*
FROM incoming LEFT JOIN fact_sales USING (dim_transaction_key, dim_product_key, dim_store_key, dim_vendor_key)
