-- The mark around each load, and how the load's ids stand to it.
WITH marks AS (
    SELECT load_id,
        greatest('TXN00000', max(max(transaction_id)) OVER earlier_loads) AS mark_before,
        greatest('TXN00000', max(max(transaction_id)) OVER (ORDER BY load_id)) AS mark_after
    FROM bronze_sales
    GROUP BY load_id
    WINDOW earlier_loads AS (ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), landings AS (
    SELECT DISTINCT transaction_id, load_id, load_id > min(load_id) OVER (PARTITION BY transaction_id) AS resent
    FROM bronze_sales
)
SELECT load_id, mark_before, mark_after,
    count(*) FILTER (transaction_id > mark_before) AS fresh_ids,
    count(*) FILTER (resent) AS resent_ids,
    count(*) FILTER (transaction_id <= mark_before AND NOT resent) AS late_ids
FROM landings JOIN marks USING (load_id)
GROUP BY load_id, mark_before, mark_after
