-- Gaps of seven days or more between a store's sale dates.
WITH dated AS (
    SELECT *,
        CASE WHEN sale_year BETWEEN 1 AND 9999 THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM source_sales
)
SELECT store_id, sale_date + 1 AS silent_from, lead(sale_date) OVER store - 1 AS silent_to,
    (silent_to - silent_from + 1)::INTEGER AS silent_days
FROM (SELECT DISTINCT store_id, sale_date FROM dated WHERE sale_date IS NOT NULL)
WINDOW store AS (PARTITION BY store_id ORDER BY sale_date)
QUALIFY silent_days >= 7
