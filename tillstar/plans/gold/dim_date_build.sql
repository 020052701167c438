-- Every day of the years that have a sale with a real date.
WITH dated AS (
    SELECT *,
        CASE WHEN sale_year BETWEEN 1 AND 9999 THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM source_sales
), days AS (
    SELECT unnest(generate_series(make_date(sale_year, 1, 1), make_date(sale_year, 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT DISTINCT sale_year FROM dated WHERE sale_date IS NOT NULL)
)
SELECT year(d) * 10000 + month(d) * 100 + day(d) AS dim_date_key,
    d AS calendar_date,
    year(d)::INTEGER AS calendar_year,
    quarter(d)::INTEGER AS calendar_quarter,
    month(d)::INTEGER AS calendar_month,
    day(d)::INTEGER AS day_of_month,
    isodow(d)::INTEGER AS day_of_week,
    d IN (SELECT sale_date FROM dated WHERE sale_date IS NOT NULL) AS has_sales
FROM days
