-- The fact with each key replaced by its rank in its dimension.
WITH transactions AS (
    SELECT dim_transaction_key, rank() OVER (ORDER BY dim_transaction_key) AS new_key FROM dim_transaction
), products AS (
    SELECT dim_product_key, rank() OVER (ORDER BY dim_product_key) AS new_key FROM dim_product
), stores AS (
    SELECT dim_store_key, rank() OVER (ORDER BY dim_store_key) AS new_key FROM dim_store
), vendors AS (
    SELECT dim_vendor_key, rank() OVER (ORDER BY dim_vendor_key) AS new_key FROM dim_vendor
)
SELECT
    transactions.new_key AS dim_transaction_key,
    products.new_key AS dim_product_key,
    stores.new_key AS dim_store_key,
    vendors.new_key AS dim_vendor_key,
    revenue, units_sold
FROM fact_sales
LEFT JOIN transactions USING (dim_transaction_key)
LEFT JOIN products USING (dim_product_key)
LEFT JOIN stores USING (dim_store_key)
LEFT JOIN vendors USING (dim_vendor_key)
