-- The source's present state of each transaction that the fact holds.
WITH store_keys AS (
    SELECT store_id, min(dim_store_key) AS dim_store_key FROM dim_store GROUP BY store_id
)
SELECT dim_transaction_key, dim_product_key, dim_store_key, dim_vendor_key, revenue, units_sold
FROM source_sales
LEFT JOIN dim_transaction USING (transaction_id)
LEFT JOIN dim_product USING (product_sku)
LEFT JOIN store_keys USING (store_id)
LEFT JOIN dim_vendor USING (vendor_id)
WHERE dim_transaction_key IN (SELECT dim_transaction_key FROM fact_sales)
