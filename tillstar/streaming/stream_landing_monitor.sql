-- Landed rows in every seven-day window that has any.
WITH windowed AS (
    SELECT loaded_at::DATE - unnest(range(7))::INTEGER AS window_start, revenue,
        list_count([UNPACK(COLUMNS(* EXCLUDE (load_id, loaded_at))::VARCHAR)]) < 17 AS incomplete
    FROM bronze_sales
)
SELECT window_start, count(*) AS row_count, count(*) FILTER (incomplete) AS incomplete_rows,
    coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS landed_revenue
FROM windowed
GROUP BY window_start
