-- Nulls, distinct values and extremes of each sales column in bronze.
WITH cells AS (
    SELECT column_name, value, true AS present
    FROM (SELECT COLUMNS(*)::VARCHAR FROM bronze_sales) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
    count(present) AS row_count,
    count(present) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    min(try_cast(value AS DECIMAL(18, 3))) FILTER (column_type <> 'VARCHAR') AS min_number,
    max(try_cast(value AS DECIMAL(18, 3))) FILTER (column_type <> 'VARCHAR') AS max_number,
    min(length(value)::INTEGER) FILTER (column_type = 'VARCHAR') AS min_length,
    max(length(value)::INTEGER) FILTER (column_type = 'VARCHAR') AS max_length
FROM (DESCRIBE bronze_sales) LEFT JOIN cells USING (column_name)
WHERE column_name NOT IN ('load_id', 'loaded_at')
GROUP BY column_name
