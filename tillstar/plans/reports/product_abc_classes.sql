-- All products by revenue, classed by the share that those before them have.
WITH totals AS (
    SELECT product_sku, sum(revenue)::DECIMAL(20, 2) AS total_revenue FROM source_sales GROUP BY product_sku
), ordered AS (
    SELECT *, row_number() OVER best_first AS list_position,
        (sum(total_revenue) OVER best_first)::DECIMAL(20, 2) AS running_revenue,
        sum(greatest(total_revenue, 0)) OVER () AS earned
    FROM totals
    WINDOW best_first AS (ORDER BY total_revenue DESC, product_sku)
)
SELECT * EXCLUDE (earned),
    CASE
        WHEN total_revenue <= 0 THEN 'C'
        WHEN running_revenue - total_revenue < 0.80 * earned THEN 'A'
        WHEN running_revenue - total_revenue < 0.95 * earned THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ordered
