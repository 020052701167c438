-- The latest version of each sale with its two derived columns.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
)
SELECT * EXCLUDE (load_id, loaded_at),
    split_part(product_sku, '-', 1) AS product_category_code,
    -- Whole-number arithmetic, because a decimal quotient would come out as a double.
    (sign(revenue) * sign(units_sold)
        * (((abs(revenue) * 100)::HUGEINT * 200000000000 // nullif(abs(units_sold::HUGEINT), 0) + 1) // 2)
        * 0.0000000000001)::DECIMAL(21, 13) AS revenue_per_unit
FROM sales
