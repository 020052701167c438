-- Unbroken runs of source sales at or below the mark that bronze lacks.
WITH mark AS (
    SELECT coalesce(max(last_load), 'TXN00000') AS id FROM load_watermark
), due AS (
    SELECT transaction_id, revenue, transaction_id IN (SELECT transaction_id FROM bronze_sales) AS landed
    FROM source_sales JOIN mark ON transaction_id <= mark.id
), runs AS (
    SELECT *, sum(landed::INTEGER) OVER (ORDER BY transaction_id) AS run FROM due
)
SELECT min(transaction_id) AS first_id, max(transaction_id) AS last_id, count(*) AS missing_sales,
    sum(revenue)::DECIMAL(20, 2) AS missing_revenue
FROM runs
WHERE NOT landed
GROUP BY run
