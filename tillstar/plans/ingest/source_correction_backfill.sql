-- The source sales that differ from their latest landing, with the columns in which they do.
WITH landed AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
)
SELECT source.*,
    concat_ws(
        ',',
        CASE WHEN source.category IS DISTINCT FROM landed.category THEN 'category' END,
        CASE WHEN source.customer_segment IS DISTINCT FROM landed.customer_segment THEN 'customer_segment' END,
        CASE WHEN source.discount_applied IS DISTINCT FROM landed.discount_applied THEN 'discount_applied' END,
        CASE WHEN source.product_brand IS DISTINCT FROM landed.product_brand THEN 'product_brand' END,
        CASE WHEN source.product_sku IS DISTINCT FROM landed.product_sku THEN 'product_sku' END,
        CASE WHEN source.revenue IS DISTINCT FROM landed.revenue THEN 'revenue' END,
        CASE WHEN source.sale_day IS DISTINCT FROM landed.sale_day THEN 'sale_day' END,
        CASE WHEN source.sale_month IS DISTINCT FROM landed.sale_month THEN 'sale_month' END,
        CASE WHEN source.sale_quarter IS DISTINCT FROM landed.sale_quarter THEN 'sale_quarter' END,
        CASE WHEN source.sale_year IS DISTINCT FROM landed.sale_year THEN 'sale_year' END,
        CASE WHEN source.sales_channel IS DISTINCT FROM landed.sales_channel THEN 'sales_channel' END,
        CASE WHEN source.store_id IS DISTINCT FROM landed.store_id THEN 'store_id' END,
        CASE WHEN source.store_name IS DISTINCT FROM landed.store_name THEN 'store_name' END,
        CASE WHEN source.units_sold IS DISTINCT FROM landed.units_sold THEN 'units_sold' END,
        CASE WHEN source.vendor_id IS DISTINCT FROM landed.vendor_id THEN 'vendor_id' END,
        CASE WHEN source.vendor_name IS DISTINCT FROM landed.vendor_name THEN 'vendor_name' END
    ) AS changed_columns
FROM source_sales AS source JOIN landed USING (transaction_id)
WHERE changed_columns <> ''
