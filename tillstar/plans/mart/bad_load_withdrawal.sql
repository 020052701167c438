-- Each transaction at its highest load among those in which at most a tenth of the rows have a null.
WITH loads AS (
    SELECT load_id, count(*) AS landed FROM bronze_sales GROUP BY load_id
), complete AS (
    SELECT load_id, count(*) AS filled FROM bronze_sales WHERE COLUMNS(*) IS NOT NULL GROUP BY load_id
), sound_loads AS (
    SELECT load_id FROM loads JOIN complete USING (load_id) WHERE 10 * (landed - filled) <= landed
), remaining AS (
    FROM bronze_sales SEMI JOIN sound_loads USING (load_id)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
)
SELECT
    transaction_id,
    CASE WHEN load_id IS NULL THEN 'removed' WHEN load_id = load_before THEN 'kept' ELSE 'restored' END AS outcome,
    load_before,
    load_id AS load_after,
    product_sku, store_id, vendor_id, revenue, units_sold
FROM (SELECT transaction_id, max(load_id) AS load_before FROM bronze_sales GROUP BY transaction_id)
LEFT JOIN remaining USING (transaction_id)
