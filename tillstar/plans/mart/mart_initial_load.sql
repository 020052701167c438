-- Each source sale with the keys and attributes that a first load gives it.
WITH store_names AS (
    SELECT store_id, store_name
    FROM source_sales
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY store_name IS NULL,
            sale_year DESC NULLS LAST, sale_month DESC NULLS LAST, sale_day DESC NULLS LAST, transaction_id DESC
    ) = 1
)
SELECT transaction_id, product_sku, store_id, vendor_id,
    dense_rank() OVER (ORDER BY transaction_id) AS dim_transaction_key,
    dense_rank() OVER (ORDER BY product_sku) AS dim_product_key,
    dense_rank() OVER (ORDER BY store_id) AS dim_store_key,
    dense_rank() OVER (ORDER BY vendor_id) AS dim_vendor_key,
    revenue, units_sold,
    split_part(product_sku, '-', 1) AS product_category_code,
    store_names.store_name,
    max(transaction_id) OVER () AS last_load
FROM source_sales JOIN store_names USING (store_id)
