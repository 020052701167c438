-- The product dimension with codes overwritten and new SKUs added.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), members AS (
    SELECT DISTINCT product_sku, split_part(product_sku, '-', 1) AS code FROM sales WHERE product_sku IS NOT NULL
)
SELECT dim_product_key, product_sku, coalesce(code, product_category_code) AS product_category_code
FROM dim_product LEFT JOIN members USING (product_sku)
UNION ALL
SELECT (SELECT coalesce(max(dim_product_key), 0) FROM dim_product) + row_number() OVER (ORDER BY product_sku),
    product_sku, code
FROM members ANTI JOIN dim_product USING (product_sku)
