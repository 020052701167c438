-- The sales that a nightly load upserts, with their calendar date and the latest attributes of their members.
WITH mark AS (
    SELECT coalesce(max(last_load), 'TXN00000') AS id FROM load_watermark
), batch AS (
    SELECT source_sales.* FROM source_sales JOIN mark ON transaction_id > mark.id
), sales AS (
    SELECT * FROM batch
    UNION ALL
    SELECT * EXCLUDE (load_id, loaded_at) FROM bronze_sales ANTI JOIN batch USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), aged AS (
    SELECT *,
        if(sale_year BETWEEN 1 AND 9999, try(make_date(sale_year, sale_month, sale_day)), NULL) AS calendar_date,
        row_number() OVER (
            ORDER BY sale_year DESC NULLS LAST, sale_month DESC NULLS LAST, sale_day DESC NULLS LAST,
                transaction_id DESC
        ) AS age
    FROM sales
)
SELECT
    transaction_id, product_sku, store_id, vendor_id, revenue, units_sold,
    discount_applied, customer_segment, sales_channel,
    year(calendar_date) * 10000 + month(calendar_date) * 100 + day(calendar_date) AS dim_date_key,
    calendar_date,
    arg_min(category, age) OVER (PARTITION BY product_sku) AS category,
    arg_min(product_brand, age) OVER (PARTITION BY product_sku) AS product_brand,
    arg_min(vendor_name, age) OVER (PARTITION BY vendor_id) AS vendor_name
FROM aged
QUALIFY product_sku IS NOT NULL AND store_id IS NOT NULL AND vendor_id IS NOT NULL
