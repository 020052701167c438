-- Rows, revenue and units per store in the source and in the fact.
WITH horizon AS (
    SELECT max(transaction_id) AS id FROM fact_sales JOIN dim_transaction USING (dim_transaction_key)
), sides AS (
    SELECT store_id, revenue, units_sold, false AS gold FROM source_sales JOIN horizon ON transaction_id <= horizon.id
    UNION ALL
    SELECT store_id, revenue, units_sold, true FROM fact_sales LEFT JOIN dim_store USING (dim_store_key)
)
SELECT store_id,
    count(*) FILTER (NOT gold) AS source_rows,
    coalesce(sum(revenue) FILTER (NOT gold), 0)::DECIMAL(20, 2) AS source_revenue,
    coalesce(sum(units_sold) FILTER (NOT gold), 0)::BIGINT AS source_units,
    count(*) FILTER (gold) AS gold_rows,
    coalesce(sum(revenue) FILTER (gold), 0)::DECIMAL(20, 2) AS gold_revenue,
    coalesce(sum(units_sold) FILTER (gold), 0)::BIGINT AS gold_units,
    (gold_revenue - source_revenue)::DECIMAL(20, 2) AS revenue_gap,
    gold_rows = source_rows AND gold_revenue = source_revenue AND gold_units = source_units AS is_balanced
FROM sides
GROUP BY store_id
