-- The fact's totals, products and stores per vendor, ranked by revenue.
SELECT vendor_id,
    count(fact_sales.dim_vendor_key) AS fact_rows,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units,
    count(DISTINCT dim_product_key) AS product_count,
    count(DISTINCT store_id) AS store_count,
    rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank
FROM dim_vendor
LEFT JOIN fact_sales USING (dim_vendor_key)
LEFT JOIN dim_store USING (dim_store_key)
GROUP BY vendor_id
