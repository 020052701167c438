-- The landed products, stores and vendors that have no stored member.
WITH strangers (dimension_name, business_key, load_id) AS (
    SELECT 'product', product_sku, load_id FROM bronze_sales ANTI JOIN dim_product USING (product_sku)
    UNION ALL SELECT 'store', store_id, load_id FROM bronze_sales ANTI JOIN dim_store USING (store_id)
    UNION ALL SELECT 'vendor', vendor_id, load_id FROM bronze_sales ANTI JOIN dim_vendor USING (vendor_id)
)
SELECT dimension_name, business_key, count(*) AS row_count, min(load_id) AS first_load_id, max(load_id) AS last_load_id
FROM strangers
WHERE business_key IS NOT NULL
GROUP BY dimension_name, business_key
