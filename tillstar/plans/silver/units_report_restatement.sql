-- Units per year and store name as published before 2024 and now, with the causes of the change.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), published AS (
    SELECT * FROM bronze_sales
    WHERE loaded_at < TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), figures AS (
    SELECT sale_year, store_name, units_sold AS was FROM published
    UNION ALL BY NAME
    SELECT sale_year, store_name, units_sold AS added FROM sales ANTI JOIN published USING (transaction_id)
    UNION ALL BY NAME
    SELECT sale_year, store_name, units_sold AS now FROM sales
)
SELECT sale_year, store_name,
    coalesce(sum(was), 0)::BIGINT AS published_units,
    coalesce(sum(added), 0)::BIGINT AS new_sale_units,
    coalesce(sum(now), 0)::BIGINT - published_units - new_sale_units AS correction_units,
    coalesce(sum(now), 0)::BIGINT AS current_units
FROM figures
GROUP BY sale_year, store_name
