-- The source sales above the mark, with the mark before and after.
WITH mark AS (
    SELECT coalesce(max(last_load), 'TXN00000') AS id FROM load_watermark
)
SELECT source_sales.*, mark.id AS previous_mark, max(transaction_id) OVER () AS new_mark
FROM source_sales JOIN mark ON transaction_id > mark.id
