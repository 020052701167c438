-- The transactions on which the source and their latest landing disagree.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), mark AS (
    SELECT coalesce(max(last_load), 'TXN00000') AS id FROM load_watermark
), compared AS (
    SELECT transaction_id,
        CASE
            WHEN source.transaction_id IS NULL THEN 'not_in_source'
            WHEN sales.transaction_id IS NOT NULL THEN 'different'
            WHEN transaction_id > (SELECT id FROM mark) THEN 'pending'
            ELSE 'missed'
        END AS finding,
        CASE WHEN source.transaction_id = sales.transaction_id THEN concat_ws(
            ',',
            CASE WHEN source.category IS DISTINCT FROM sales.category THEN 'category' END,
            CASE WHEN source.customer_segment IS DISTINCT FROM sales.customer_segment THEN 'customer_segment' END,
            CASE WHEN source.discount_applied IS DISTINCT FROM sales.discount_applied THEN 'discount_applied' END,
            CASE WHEN source.product_brand IS DISTINCT FROM sales.product_brand THEN 'product_brand' END,
            CASE WHEN source.product_sku IS DISTINCT FROM sales.product_sku THEN 'product_sku' END,
            CASE WHEN source.revenue IS DISTINCT FROM sales.revenue THEN 'revenue' END,
            CASE WHEN source.sale_day IS DISTINCT FROM sales.sale_day THEN 'sale_day' END,
            CASE WHEN source.sale_month IS DISTINCT FROM sales.sale_month THEN 'sale_month' END,
            CASE WHEN source.sale_quarter IS DISTINCT FROM sales.sale_quarter THEN 'sale_quarter' END,
            CASE WHEN source.sale_year IS DISTINCT FROM sales.sale_year THEN 'sale_year' END,
            CASE WHEN source.sales_channel IS DISTINCT FROM sales.sales_channel THEN 'sales_channel' END,
            CASE WHEN source.store_id IS DISTINCT FROM sales.store_id THEN 'store_id' END,
            CASE WHEN source.store_name IS DISTINCT FROM sales.store_name THEN 'store_name' END,
            CASE WHEN source.units_sold IS DISTINCT FROM sales.units_sold THEN 'units_sold' END,
            CASE WHEN source.vendor_id IS DISTINCT FROM sales.vendor_id THEN 'vendor_id' END,
            CASE WHEN source.vendor_name IS DISTINCT FROM sales.vendor_name THEN 'vendor_name' END
        ) END AS differing_columns,
        source.revenue AS source_revenue,
        sales.revenue AS bronze_revenue
    FROM source_sales AS source FULL JOIN sales USING (transaction_id)
)
SELECT * FROM compared WHERE differing_columns IS DISTINCT FROM ''
