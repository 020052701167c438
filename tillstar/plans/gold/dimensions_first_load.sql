-- The members of all four dimensions, keyed from 1.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), store_names AS (
    SELECT store_id, store_name
    FROM sales
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY store_name IS NULL,
            sale_year DESC NULLS LAST, sale_month DESC NULLS LAST, sale_day DESC NULLS LAST, transaction_id DESC
    ) = 1
), members (dimension_name, business_key, value) AS (
    SELECT 'product', product_sku, split_part(product_sku, '-', 1) FROM sales WHERE product_sku IS NOT NULL
    UNION SELECT 'store', store_id, store_name FROM store_names
    UNION SELECT 'vendor', vendor_id, NULL FROM sales WHERE vendor_id IS NOT NULL
    UNION SELECT 'transaction', transaction_id, NULL FROM sales
)
SELECT dimension_name, business_key,
    row_number() OVER (PARTITION BY dimension_name ORDER BY business_key) AS member_key,
    value AS attribute_value
FROM members
