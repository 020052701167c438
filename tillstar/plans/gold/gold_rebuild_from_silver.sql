-- One fact row per sale, keyed by the stored dimensions and their new members, with what the keys point to.
WITH sales AS (
    FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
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
), names AS (
    SELECT store_id, store_name FROM sales WHERE store_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY sale_year DESC NULLS LAST, sale_month DESC NULLS LAST, sale_day DESC NULLS LAST, transaction_id DESC
    ) = 1
)
SELECT
    transaction_id, product_sku, store_id, vendor_id,
    dim_transaction_key, dim_product_key, dim_store_key, dim_vendor_key, revenue, units_sold,
    string_split(product_sku, '-')[1] AS product_category_code,
    coalesce(names.store_name, stored_name) AS store_name
FROM sales
LEFT JOIN transactions USING (transaction_id)
LEFT JOIN products USING (product_sku)
LEFT JOIN (SELECT store_id, min(dim_store_key) AS dim_store_key FROM stores GROUP BY store_id) USING (store_id)
LEFT JOIN vendors USING (vendor_id)
LEFT JOIN names USING (store_id)
LEFT JOIN (SELECT dim_store_key, store_name AS stored_name FROM dim_store) USING (dim_store_key)
