-- Each month's sales before October 2024 and now, and whether any of them changed.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), earlier AS (
    SELECT * FROM bronze_sales
    WHERE loaded_at < TIMESTAMP '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), versions AS (
    SELECT * EXCLUDE (load_id, loaded_at, is_now), bool_or(NOT is_now) AS was, bool_or(is_now) AS stays
    FROM (SELECT *, false AS is_now FROM earlier UNION ALL SELECT *, true FROM sales)
    GROUP BY ALL
)
SELECT sale_year, sale_month,
    count(*) FILTER (was) AS sales_before,
    count(*) FILTER (stays) AS sales_after,
    coalesce(sum(revenue) FILTER (was), 0)::DECIMAL(20, 2) AS revenue_before,
    coalesce(sum(revenue) FILTER (stays), 0)::DECIMAL(20, 2) AS revenue_after,
    bool_or(was <> stays) AS was_rewritten
FROM versions
GROUP BY sale_year, sale_month
