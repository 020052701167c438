-- The source's ids in 64 ranges of equal size.
WITH placed AS (
    SELECT *, (1 + 64 * (row_number() OVER (ORDER BY transaction_id) - 1) // count(*) OVER ())::INTEGER AS range_no
    FROM source_sales
)
SELECT range_no, lag(max(transaction_id)) OVER (ORDER BY range_no) AS after_id, max(transaction_id) AS up_to_id,
    count(*) AS sale_count, sum(revenue)::DECIMAL(20, 2) AS total_revenue
FROM placed
GROUP BY range_no
