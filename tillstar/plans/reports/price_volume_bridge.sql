-- Each category's change in revenue from 2023 to 2024, by cause.
WITH products AS (
    SELECT category, product_sku,
        sum(revenue) FILTER (sale_year = 2023) AS r0, sum(units_sold) FILTER (sale_year = 2023) AS u0,
        sum(revenue) FILTER (sale_year = 2024) AS r1, sum(units_sold) FILTER (sale_year = 2024) AS u1
    FROM source_sales
    WHERE units_sold > 0 AND sale_year IN (2023, 2024)
    GROUP BY category, product_sku
)
SELECT category,
    coalesce(sum(r0), 0)::DECIMAL(20, 2) AS revenue_before,
    coalesce(sum(r1), 0)::DECIMAL(20, 2) AS revenue_after,
    coalesce(sum((r1 / u1 - r0 / u0) * u1), 0) AS price_effect,
    coalesce(sum((u1 - u0) * (r0 / u0)), 0) AS volume_effect,
    coalesce(sum(r1) FILTER (u0 IS NULL), 0)::DECIMAL(20, 2) AS new_revenue,
    coalesce(sum(r0) FILTER (u1 IS NULL), 0)::DECIMAL(20, 2) AS lost_revenue
FROM products
GROUP BY category
