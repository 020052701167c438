-- The fact's totals per store and product category code.
SELECT store_id, product_category_code,
    count(*) AS fact_rows,
    count(DISTINCT dim_transaction_key) AS transaction_count,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units,
    total_revenue / nullif(total_units, 0) AS revenue_per_unit
FROM fact_sales
LEFT JOIN dim_store USING (dim_store_key)
LEFT JOIN dim_product USING (dim_product_key)
GROUP BY store_id, product_category_code
