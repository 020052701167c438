-- The start value of the mark against the ids in the source.
SELECT 'TXN00000' AS last_load,
    min(transaction_id) AS min_transaction_id,
    max(transaction_id) AS max_transaction_id,
    count(*) FILTER (transaction_id > 'TXN00000') AS pending_sales,
    count(*) FILTER (transaction_id <= 'TXN00000') AS unreachable_sales
FROM source_sales
