-- The least-squares line of units against discount, from exact sums with the discount in thousandths.
WITH points AS (
    SELECT category, sales_channel, (discount_applied * 1000)::HUGEINT AS x, units_sold::HUGEINT AS y
    FROM source_sales
    WHERE units_sold > 0
), sums AS (
    SELECT category, sales_channel, count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y,
        nullif(n * sum(x * x) - sum(x) * sum(x), 0)::DOUBLE AS sxx,
        nullif(n * sum(y * y) - sum(y) * sum(y), 0)::DOUBLE AS syy,
        (n * sum(x * y) - sum(x) * sum(y))::DOUBLE AS sxy
    FROM points
    GROUP BY category, sales_channel
)
SELECT category, sales_channel, n AS sale_count, mean_y - sxy / sxx * mean_x AS base_units,
    1000 * sxy / sxx AS discount_slope, sxy * sxy / (sxx * syy) AS r_squared
FROM sums
