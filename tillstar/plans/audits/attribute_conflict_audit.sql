-- The business keys with several values for one attribute.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), counts (attribute_name, business_key, value, n) AS (
    SELECT 'store_name', store_id, store_name, count(*) FROM sales GROUP BY ALL
    UNION ALL SELECT 'vendor_name', vendor_id, vendor_name, count(*) FROM sales GROUP BY ALL
    UNION ALL SELECT 'category', product_sku, category, count(*) FROM sales GROUP BY ALL
    UNION ALL SELECT 'product_brand', product_sku, product_brand, count(*) FROM sales GROUP BY ALL
)
SELECT attribute_name, business_key, count(*) AS value_count, first(value ORDER BY n DESC, value) AS usual_value,
    max(n) AS usual_sales, (sum(n) - max(n))::BIGINT AS other_sales
FROM counts
WHERE business_key IS NOT NULL AND value IS NOT NULL
GROUP BY attribute_name, business_key
HAVING count(*) > 1
