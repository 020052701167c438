-- The record rules that each landing of each sale breaks.
WITH checked AS (
    SELECT transaction_id, load_id,
        sales_channel NOT IN ('Online', 'In-Store') AS channel_value,
        sale_day NOT BETWEEN 1 AND 31 AS day_range,
        discount_applied NOT BETWEEN 0 AND 1 AS discount_range,
        greatest(length(store_id), length(vendor_id), length(sales_channel)) > 10
            OR greatest(length(transaction_id), length(product_sku), length(customer_segment)) > 15
            OR greatest(length(category), length(product_brand)) > 20
            OR length(vendor_name) > 25
            OR length(store_name) > 30 AS max_length,
        sale_month NOT BETWEEN 1 AND 12 AS month_range,
        list_count([UNPACK(COLUMNS(* EXCLUDE (load_id, loaded_at))::VARCHAR)]) < 17 AS not_null,
        sale_quarter NOT BETWEEN 1 AND 4 AS quarter_range,
        sale_year NOT BETWEEN -32768 AND 32767 AS year_range
    FROM bronze_sales
), named AS (
    SELECT transaction_id, load_id,
        concat_ws(
            ',',
            CASE WHEN channel_value THEN 'channel_value' END,
            CASE WHEN day_range THEN 'day_range' END,
            CASE WHEN discount_range THEN 'discount_range' END,
            CASE WHEN max_length THEN 'max_length' END,
            CASE WHEN month_range THEN 'month_range' END,
            CASE WHEN not_null THEN 'not_null' END,
            CASE WHEN quarter_range THEN 'quarter_range' END,
            CASE WHEN year_range THEN 'year_range' END
        ) AS violations
    FROM checked
)
SELECT transaction_id, load_id, count(*) AS row_copies, violations = '' AS is_valid, violations
FROM named
GROUP BY transaction_id, load_id, violations
