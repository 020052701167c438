-- Each source sale with the keys that two loads give it, the first of them up to the stored mark.
WITH mark AS (
    SELECT coalesce(max(last_load), 'TXN00000') AS id FROM load_watermark
), runs AS (
    SELECT *,
        min(transaction_id) OVER (PARTITION BY product_sku) > (SELECT id FROM mark) AS later_product,
        min(transaction_id) OVER (PARTITION BY store_id) > (SELECT id FROM mark) AS later_store,
        min(transaction_id) OVER (PARTITION BY vendor_id) > (SELECT id FROM mark) AS later_vendor
    FROM source_sales
)
SELECT transaction_id, product_sku, store_id, vendor_id,
    dense_rank() OVER (ORDER BY transaction_id) AS dim_transaction_key,
    dense_rank() OVER (ORDER BY later_product, product_sku) AS dim_product_key,
    dense_rank() OVER (ORDER BY later_store, store_id) AS dim_store_key,
    dense_rank() OVER (ORDER BY later_vendor, vendor_id) AS dim_vendor_key,
    revenue, units_sold,
    max(transaction_id) OVER () AS last_load
FROM runs
