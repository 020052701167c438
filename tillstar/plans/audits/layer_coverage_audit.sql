-- Per month of the source, how many of its sales have reached bronze, the transaction dimension and the fact.
WITH progress AS (
    SELECT sale_year, sale_month, revenue,
        transaction_id IN (SELECT transaction_id FROM bronze_sales) AS landed,
        transaction_id IN (SELECT transaction_id FROM dim_transaction) AS keyed,
        transaction_id IN (
            SELECT transaction_id FROM dim_transaction SEMI JOIN fact_sales USING (dim_transaction_key)
        ) AS loaded
    FROM source_sales
)
SELECT sale_year, sale_month,
    count(*) AS source_sales,
    count(*) FILTER (landed) AS landed_sales,
    count(*) FILTER (keyed) AS keyed_sales,
    count(*) FILTER (loaded) AS loaded_sales,
    coalesce(sum(revenue) FILTER (NOT loaded), 0)::DECIMAL(20, 2) AS unloaded_revenue
FROM progress
GROUP BY sale_year, sale_month
