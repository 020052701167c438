-- The transactions with more than one fact row.
WITH fact AS (
    SELECT *,
        dim_product_key IS NOT NULL AND dim_store_key IS NOT NULL AND dim_vendor_key IS NOT NULL AS complete,
        count(*) OVER (PARTITION BY dim_transaction_key, dim_product_key, dim_store_key, dim_vendor_key) AS alike
    FROM fact_sales
    WHERE dim_transaction_key IS NOT NULL
)
SELECT dim_transaction_key, transaction_id,
    count(*) AS fact_rows,
    count(*) FILTER (NOT complete) AS null_key_rows,
    count(DISTINCT (dim_product_key, dim_store_key, dim_vendor_key)) FILTER (complete) AS key_combinations,
    count(*) FILTER (complete AND alike > 1) AS ambiguous_rows,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue
FROM fact LEFT JOIN dim_transaction USING (dim_transaction_key)
GROUP BY dim_transaction_key, transaction_id
HAVING count(*) > 1
