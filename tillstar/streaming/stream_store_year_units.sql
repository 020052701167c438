-- Sales and units per year and store name.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
)
SELECT sale_year, store_name, count(*) AS sale_count, sum(units_sold)::BIGINT AS total_units_sold
FROM sales
GROUP BY sale_year, store_name
