-- Each store's units and rank per year, beside those of the year before.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), ranked AS (
    SELECT sale_year, store_id, coalesce(sum(units_sold), 0)::BIGINT AS total_units,
        rank() OVER (PARTITION BY sale_year ORDER BY total_units DESC) AS units_rank
    FROM sales
    WHERE sale_year IS NOT NULL AND store_id IS NOT NULL
    GROUP BY sale_year, store_id
)
SELECT ranked.*, earlier.total_units AS prior_units, earlier.units_rank AS prior_rank,
    CASE WHEN prior_units > 0 THEN (ranked.total_units - prior_units) / prior_units END AS units_growth
FROM ranked
LEFT JOIN ranked AS earlier ON earlier.store_id = ranked.store_id AND earlier.sale_year = ranked.sale_year::BIGINT - 1
