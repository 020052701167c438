-- Irregular ids, and regular ones that sort below an id with a smaller number.
WITH ids AS (
    SELECT transaction_id, try_cast(regexp_extract(transaction_id, '^TXN([0-9]{1,18})$', 1) AS BIGINT) AS number
    FROM source_sales
)
SELECT transaction_id, 'shadowed' AS problem,
    max(transaction_id) OVER (ORDER BY number RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS blocking_id
FROM ids
WHERE number IS NOT NULL
QUALIFY blocking_id > transaction_id
UNION ALL
SELECT transaction_id, 'irregular', NULL FROM ids WHERE number IS NULL
