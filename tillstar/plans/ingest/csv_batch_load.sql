-- The sales table with the first valid line of each new transaction added.
WITH split AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
            FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS field
    FROM csv_batch_lines
    WHERE line_no <> 1 AND line_text <> ''
), typed AS (
    SELECT *,
        field[1] AS store_id,
        field[2] AS vendor_id,
        field[3] AS product_sku,
        try_cast(regexp_extract(field[4], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(10, 2)) AS revenue,
        try_cast(regexp_extract(field[5], '^-?[0-9]+$') AS INTEGER) AS units_sold,
        field[6] AS transaction_id,
        try_cast(regexp_extract(field[7], '^-?[0-9]+$') AS INTEGER) AS sale_day,
        try_cast(regexp_extract(field[8], '^-?[0-9]+$') AS INTEGER) AS sale_month,
        try_cast(regexp_extract(field[9], '^-?[0-9]+$') AS INTEGER) AS sale_year,
        try_cast(regexp_extract(field[10], '^-?[0-9]+$') AS INTEGER) AS sale_quarter,
        field[11] AS store_name,
        field[12] AS vendor_name,
        field[13] AS category,
        field[14] AS product_brand,
        try_cast(regexp_extract(field[15], '^-?[0-9]+(\.[0-9]+)?$') AS DECIMAL(4, 3)) AS discount_applied,
        field[16] AS customer_segment,
        field[17] AS sales_channel
    FROM split
), checked AS (
    SELECT *,
        CASE
            WHEN field IS NULL OR len(field) <> 17 THEN ['malformed', NULL]
            WHEN field[4] IS NOT NULL AND revenue IS NULL THEN ['bad_number', 'revenue']
            WHEN field[5] IS NOT NULL AND units_sold IS NULL THEN ['bad_number', 'units_sold']
            WHEN field[7] IS NOT NULL AND sale_day IS NULL THEN ['bad_number', 'sale_day']
            WHEN field[8] IS NOT NULL AND sale_month IS NULL THEN ['bad_number', 'sale_month']
            WHEN field[9] IS NOT NULL AND sale_year IS NULL THEN ['bad_number', 'sale_year']
            WHEN field[10] IS NOT NULL AND sale_quarter IS NULL THEN ['bad_number', 'sale_quarter']
            WHEN field[15] IS NOT NULL AND discount_applied IS NULL THEN ['bad_number', 'discount_applied']
            WHEN store_id IS NULL THEN ['null_value', 'store_id']
            WHEN vendor_id IS NULL THEN ['null_value', 'vendor_id']
            WHEN product_sku IS NULL THEN ['null_value', 'product_sku']
            WHEN revenue IS NULL THEN ['null_value', 'revenue']
            WHEN units_sold IS NULL THEN ['null_value', 'units_sold']
            WHEN transaction_id IS NULL THEN ['null_value', 'transaction_id']
            WHEN sale_day IS NULL THEN ['null_value', 'sale_day']
            WHEN sale_month IS NULL THEN ['null_value', 'sale_month']
            WHEN sale_year IS NULL THEN ['null_value', 'sale_year']
            WHEN sale_quarter IS NULL THEN ['null_value', 'sale_quarter']
            WHEN store_name IS NULL THEN ['null_value', 'store_name']
            WHEN vendor_name IS NULL THEN ['null_value', 'vendor_name']
            WHEN category IS NULL THEN ['null_value', 'category']
            WHEN product_brand IS NULL THEN ['null_value', 'product_brand']
            WHEN discount_applied IS NULL THEN ['null_value', 'discount_applied']
            WHEN customer_segment IS NULL THEN ['null_value', 'customer_segment']
            WHEN sales_channel IS NULL THEN ['null_value', 'sales_channel']
            WHEN length(store_id) > 10 THEN ['too_long', 'store_id']
            WHEN length(vendor_id) > 10 THEN ['too_long', 'vendor_id']
            WHEN length(product_sku) > 15 THEN ['too_long', 'product_sku']
            WHEN length(transaction_id) > 15 THEN ['too_long', 'transaction_id']
            WHEN length(store_name) > 30 THEN ['too_long', 'store_name']
            WHEN length(vendor_name) > 25 THEN ['too_long', 'vendor_name']
            WHEN length(category) > 20 THEN ['too_long', 'category']
            WHEN length(product_brand) > 20 THEN ['too_long', 'product_brand']
            WHEN length(customer_segment) > 15 THEN ['too_long', 'customer_segment']
            WHEN length(sales_channel) > 10 THEN ['too_long', 'sales_channel']
            WHEN sale_day NOT BETWEEN 1 AND 31 THEN ['out_of_range', 'sale_day']
            WHEN sale_month NOT BETWEEN 1 AND 12 THEN ['out_of_range', 'sale_month']
            WHEN sale_year NOT BETWEEN -32768 AND 32767 THEN ['out_of_range', 'sale_year']
            WHEN sale_quarter NOT BETWEEN 1 AND 4 THEN ['out_of_range', 'sale_quarter']
            WHEN discount_applied NOT BETWEEN 0 AND 1 THEN ['out_of_range', 'discount_applied']
            WHEN sales_channel NOT IN ('Online', 'In-Store') THEN ['bad_channel', 'sales_channel']
        END AS fault
    FROM typed
)
SELECT *, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no FROM source_sales
UNION ALL
SELECT transaction_id, store_id, vendor_id, product_sku, revenue, units_sold, sale_day, sale_month, sale_year,
    sale_quarter, store_name, vendor_name, category, product_brand, discount_applied, customer_segment,
    sales_channel, file_name, line_no
FROM checked ANTI JOIN source_sales USING (transaction_id)
WHERE fault IS NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1
