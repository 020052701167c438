-- The transaction dimension with new transactions added.
SELECT dim_transaction_key, transaction_id FROM dim_transaction
UNION ALL
SELECT (SELECT coalesce(max(dim_transaction_key), 0) FROM dim_transaction)
    + row_number() OVER (ORDER BY transaction_id), transaction_id
FROM (SELECT DISTINCT transaction_id FROM bronze_sales WHERE transaction_id IS NOT NULL)
ANTI JOIN dim_transaction USING (transaction_id)
