-- The share of each load's rows that break each record rule.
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
)
SELECT load_id, rule_name, count(*) AS rows_checked, count(*) FILTER (broken) AS rows_failed,
    rows_failed / rows_checked AS failure_rate
FROM checked UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE (transaction_id, load_id))))
GROUP BY load_id, rule_name
