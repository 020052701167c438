-- Bronze per landing month, with and without its exact repeats.
WITH once AS (
    SELECT *, count(*) AS copies FROM bronze_sales GROUP BY ALL
)
SELECT date_trunc('month', loaded_at)::DATE AS landing_month,
    sum(copies)::BIGINT AS rows_before,
    count(*) AS rows_after,
    count(DISTINCT load_id) AS load_count,
    count(DISTINCT transaction_id) AS transaction_count,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue_after
FROM once
GROUP BY landing_month
