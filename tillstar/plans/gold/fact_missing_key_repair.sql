-- The fact with broken keys replaced by those of the source sale, and without repeats.
WITH store_keys AS (
    SELECT store_id, min(dim_store_key) AS dim_store_key FROM dim_store GROUP BY store_id
), wanted AS (
    SELECT dim_transaction_key, dim_product_key, dim_store_key, dim_vendor_key
    FROM source_sales
    LEFT JOIN dim_transaction USING (transaction_id)
    LEFT JOIN dim_product USING (product_sku)
    LEFT JOIN store_keys USING (store_id)
    LEFT JOIN dim_vendor USING (vendor_id)
), repaired AS (
    SELECT fact.dim_transaction_key,
        coalesce(dim_product.dim_product_key, wanted.dim_product_key, fact.dim_product_key) AS dim_product_key,
        coalesce(dim_store.dim_store_key, wanted.dim_store_key, fact.dim_store_key) AS dim_store_key,
        coalesce(dim_vendor.dim_vendor_key, wanted.dim_vendor_key, fact.dim_vendor_key) AS dim_vendor_key,
        revenue, units_sold
    FROM fact_sales AS fact
    LEFT JOIN wanted ON wanted.dim_transaction_key = fact.dim_transaction_key
    LEFT JOIN dim_product ON dim_product.dim_product_key = fact.dim_product_key
    LEFT JOIN dim_store ON dim_store.dim_store_key = fact.dim_store_key
    LEFT JOIN dim_vendor ON dim_vendor.dim_vendor_key = fact.dim_vendor_key
)
SELECT DISTINCT * FROM repaired WHERE dim_transaction_key IS NOT NULL
UNION ALL
SELECT * FROM repaired WHERE dim_transaction_key IS NULL
