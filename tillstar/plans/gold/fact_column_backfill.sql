-- The fact rows with the date key, discount, segment and channel of their sales.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), dated AS (
    SELECT *,
        CASE WHEN sale_year BETWEEN 1 AND 9999 THEN try(make_date(sale_year, sale_month, sale_day)) END AS sale_date
    FROM sales
)
SELECT fact_sales.*,
    year(sale_date) * 10000 + month(sale_date) * 100 + day(sale_date) AS dim_date_key,
    discount_applied, customer_segment, sales_channel
FROM fact_sales
LEFT JOIN dim_transaction USING (dim_transaction_key)
LEFT JOIN dated USING (transaction_id)
