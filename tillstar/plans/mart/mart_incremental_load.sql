-- The stored fact after a nightly load, with the business keys that it then points to.
WITH mark AS (
    SELECT coalesce(max(last_load), 'TXN00000') AS id FROM load_watermark
), batch AS (
    SELECT source_sales.* FROM source_sales JOIN mark ON transaction_id > mark.id
), sales AS (
    SELECT * FROM batch
    UNION ALL
    SELECT * EXCLUDE (load_id, loaded_at) FROM bronze_sales ANTI JOIN batch USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), transactions AS (
    SELECT dim_transaction_key, transaction_id FROM dim_transaction
    UNION ALL
    SELECT (SELECT coalesce(max(dim_transaction_key), 0) FROM dim_transaction)
        + row_number() OVER (ORDER BY transaction_id), transaction_id
    FROM (SELECT DISTINCT transaction_id FROM sales WHERE transaction_id IS NOT NULL)
    ANTI JOIN dim_transaction USING (transaction_id)
), products AS (
    SELECT dim_product_key, product_sku FROM dim_product
    UNION ALL
    SELECT (SELECT coalesce(max(dim_product_key), 0) FROM dim_product)
        + row_number() OVER (ORDER BY product_sku), product_sku
    FROM (SELECT DISTINCT product_sku FROM sales WHERE product_sku IS NOT NULL)
    ANTI JOIN dim_product USING (product_sku)
), stores AS (
    SELECT dim_store_key, store_id FROM dim_store
    UNION ALL
    SELECT (SELECT coalesce(max(dim_store_key), 0) FROM dim_store)
        + row_number() OVER (ORDER BY store_id), store_id
    FROM (SELECT DISTINCT store_id FROM sales WHERE store_id IS NOT NULL)
    ANTI JOIN dim_store USING (store_id)
), vendors AS (
    SELECT dim_vendor_key, vendor_id FROM dim_vendor
    UNION ALL
    SELECT (SELECT coalesce(max(dim_vendor_key), 0) FROM dim_vendor)
        + row_number() OVER (ORDER BY vendor_id), vendor_id
    FROM (SELECT DISTINCT vendor_id FROM sales WHERE vendor_id IS NOT NULL)
    ANTI JOIN dim_vendor USING (vendor_id)
), incoming AS (
    SELECT dim_transaction_key, dim_product_key, dim_store_key, dim_vendor_key, revenue, units_sold
    FROM sales
    JOIN transactions USING (transaction_id)
    JOIN products USING (product_sku)
    JOIN (SELECT store_id, min(dim_store_key) AS dim_store_key FROM stores GROUP BY store_id) USING (store_id)
    JOIN vendors USING (vendor_id)
), merged AS (
    SELECT *
    FROM fact_sales ANTI JOIN incoming USING (dim_transaction_key, dim_product_key, dim_store_key, dim_vendor_key)
    UNION ALL
    SELECT incoming.*
    FROM incoming LEFT JOIN fact_sales USING (dim_transaction_key, dim_product_key, dim_store_key, dim_vendor_key)
)
SELECT transaction_id, product_sku, store_id, vendor_id, merged.*
FROM merged
LEFT JOIN transactions USING (dim_transaction_key)
LEFT JOIN products USING (dim_product_key)
LEFT JOIN stores USING (dim_store_key)
LEFT JOIN vendors USING (dim_vendor_key)
