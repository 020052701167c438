-- Both channels side by side per category and tenth of discount.
SELECT category, ceil(discount_applied * 10)::INTEGER AS discount_band,
    count(*) FILTER (sales_channel = 'Online') AS online_sales,
    coalesce(sum(units_sold) FILTER (sales_channel = 'Online'), 0)::BIGINT AS online_units,
    coalesce(sum(revenue) FILTER (sales_channel = 'Online'), 0)::DECIMAL(20, 2) AS online_revenue,
    count(*) FILTER (sales_channel = 'In-Store') AS in_store_sales,
    coalesce(sum(units_sold) FILTER (sales_channel = 'In-Store'), 0)::BIGINT AS in_store_units,
    coalesce(sum(revenue) FILTER (sales_channel = 'In-Store'), 0)::DECIMAL(20, 2) AS in_store_revenue
FROM source_sales
GROUP BY category, discount_band
