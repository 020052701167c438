-- First landings, and later ones that differ from the landing before.
WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY load_id) AS version
    FROM (SELECT DISTINCT * FROM bronze_sales)
)
SELECT later.transaction_id, later.load_id,
    CASE WHEN later.version = 1 THEN 'insert' ELSE 'update' END AS change_kind,
    CASE WHEN later.version > 1 THEN concat_ws(
        ',',
        CASE WHEN later.category IS DISTINCT FROM earlier.category THEN 'category' END,
        CASE WHEN later.customer_segment IS DISTINCT FROM earlier.customer_segment THEN 'customer_segment' END,
        CASE WHEN later.discount_applied IS DISTINCT FROM earlier.discount_applied THEN 'discount_applied' END,
        CASE WHEN later.product_brand IS DISTINCT FROM earlier.product_brand THEN 'product_brand' END,
        CASE WHEN later.product_sku IS DISTINCT FROM earlier.product_sku THEN 'product_sku' END,
        CASE WHEN later.revenue IS DISTINCT FROM earlier.revenue THEN 'revenue' END,
        CASE WHEN later.sale_day IS DISTINCT FROM earlier.sale_day THEN 'sale_day' END,
        CASE WHEN later.sale_month IS DISTINCT FROM earlier.sale_month THEN 'sale_month' END,
        CASE WHEN later.sale_quarter IS DISTINCT FROM earlier.sale_quarter THEN 'sale_quarter' END,
        CASE WHEN later.sale_year IS DISTINCT FROM earlier.sale_year THEN 'sale_year' END,
        CASE WHEN later.sales_channel IS DISTINCT FROM earlier.sales_channel THEN 'sales_channel' END,
        CASE WHEN later.store_id IS DISTINCT FROM earlier.store_id THEN 'store_id' END,
        CASE WHEN later.store_name IS DISTINCT FROM earlier.store_name THEN 'store_name' END,
        CASE WHEN later.units_sold IS DISTINCT FROM earlier.units_sold THEN 'units_sold' END,
        CASE WHEN later.vendor_id IS DISTINCT FROM earlier.vendor_id THEN 'vendor_id' END,
        CASE WHEN later.vendor_name IS DISTINCT FROM earlier.vendor_name THEN 'vendor_name' END
    ) END AS changed_columns,
    (coalesce(later.revenue, 0) - coalesce(earlier.revenue, 0))::DECIMAL(11, 2) AS revenue_change,
    coalesce(later.units_sold, 0)::BIGINT - coalesce(earlier.units_sold, 0) AS units_change
FROM versions AS later
LEFT JOIN versions AS earlier ON earlier.transaction_id = later.transaction_id AND earlier.version = later.version - 1
WHERE changed_columns IS DISTINCT FROM ''
