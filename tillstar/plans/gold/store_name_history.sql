-- Each store's names as dated versions, with the units sold in each span.
WITH dated AS (
    SELECT *,
        CASE WHEN sale_year BETWEEN 1 AND 9999 THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM source_sales
), days AS (
    SELECT store_id, sale_date, arg_max(store_name, transaction_id) AS store_name, sum(units_sold) AS units
    FROM dated
    WHERE sale_date IS NOT NULL
    GROUP BY store_id, sale_date
), starts AS (
    SELECT * FROM days
    QUALIFY store_name IS DISTINCT FROM lag(store_name) OVER (PARTITION BY store_id ORDER BY sale_date)
), versions AS (
    SELECT store_id, row_number() OVER store::INTEGER AS version_no, store_name,
        sale_date AS valid_from, lead(sale_date) OVER store AS valid_to
    FROM starts
    WINDOW store AS (PARTITION BY store_id ORDER BY sale_date)
)
SELECT versions.*, valid_to IS NULL AS is_current, sum(units)::BIGINT AS total_units
FROM versions
JOIN days ON days.store_id = versions.store_id AND sale_date >= valid_from AND coalesce(sale_date < valid_to, true)
GROUP BY ALL
