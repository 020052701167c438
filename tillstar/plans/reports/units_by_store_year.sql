-- Units per year and store name, best first.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
)
SELECT sale_year, store_name, sum(units_sold)::BIGINT AS total_units_sold,
    row_number() OVER (
        ORDER BY sale_year NULLS FIRST, sum(units_sold) DESC NULLS LAST, store_name NULLS FIRST
    ) AS report_position
FROM sales
GROUP BY sale_year, store_name
