-- Where each delivered record ends, with the fact row of those that are loaded after a first load of the source.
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
), entered AS (
    SELECT * FROM typed ANTI JOIN source_sales USING (transaction_id)
    WHERE COLUMNS(typed.*) IS NOT NULL AND len(field) = 17
        AND length(store_id) <= 10 AND length(vendor_id) <= 10 AND length(product_sku) <= 15
        AND length(transaction_id) <= 15 AND length(store_name) <= 30 AND length(vendor_name) <= 25
        AND length(category) <= 20 AND length(product_brand) <= 20 AND length(customer_segment) <= 15
        AND sale_day BETWEEN 1 AND 31 AND sale_month BETWEEN 1 AND 12 AND sale_year BETWEEN -32768 AND 32767
        AND sale_quarter BETWEEN 1 AND 4 AND discount_applied BETWEEN 0 AND 1
        AND sales_channel IN ('Online', 'In-Store')
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1
), loaded AS (
    SELECT *, 1 AS night FROM source_sales
    UNION ALL BY NAME
    SELECT *, 2 AS night FROM entered
    WHERE transaction_id > (SELECT coalesce(max(transaction_id), 'TXN00000') FROM source_sales)
), transactions AS (
    SELECT transaction_id, row_number() OVER (ORDER BY min(night), transaction_id) AS dim_transaction_key
    FROM loaded GROUP BY transaction_id
), products AS (
    SELECT product_sku, row_number() OVER (ORDER BY min(night), product_sku) AS dim_product_key
    FROM loaded GROUP BY product_sku
), stores AS (
    SELECT store_id, row_number() OVER (ORDER BY min(night), store_id) AS dim_store_key
    FROM loaded GROUP BY store_id
), vendors AS (
    SELECT vendor_id, row_number() OVER (ORDER BY min(night), vendor_id) AS dim_vendor_key
    FROM loaded GROUP BY vendor_id
)
SELECT
    file_name,
    line_no,
    CASE WHEN night = 2 THEN 'loaded' WHEN has_entered THEN 'behind_mark' ELSE 'quarantined' END AS outcome,
    transaction_id, dim_transaction_key, dim_product_key, dim_store_key, dim_vendor_key, revenue, units_sold
FROM split
LEFT JOIN (SELECT file_name, line_no, true AS has_entered FROM entered) USING (file_name, line_no)
LEFT JOIN loaded USING (file_name, line_no)
LEFT JOIN transactions USING (transaction_id)
LEFT JOIN products USING (product_sku)
LEFT JOIN stores USING (store_id)
LEFT JOIN vendors USING (vendor_id)
