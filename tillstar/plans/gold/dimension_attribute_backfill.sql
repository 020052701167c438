-- Each stored member's added attributes, from its latest sale that states them.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), stated AS (
    SELECT 'category' AS attribute_name, dim_product_key AS member_key, product_sku AS business_key,
        category AS attribute_value, sales.*
    FROM dim_product LEFT JOIN sales USING (product_sku)
    UNION ALL
    SELECT 'product_brand', dim_product_key, product_sku, product_brand, sales.*
    FROM dim_product LEFT JOIN sales USING (product_sku)
    UNION ALL
    SELECT 'vendor_name', dim_vendor_key, vendor_id, vendor_name, sales.*
    FROM dim_vendor LEFT JOIN sales USING (vendor_id)
)
SELECT attribute_name, member_key, business_key, attribute_value
FROM stated
QUALIFY row_number() OVER (
    PARTITION BY attribute_name, member_key
    ORDER BY attribute_value IS NULL,
        sale_year DESC NULLS LAST, sale_month DESC NULLS LAST, sale_day DESC NULLS LAST, transaction_id DESC
) = 1
