-- The vendor dimension with new vendors added.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
)
SELECT dim_vendor_key, vendor_id FROM dim_vendor
UNION ALL
SELECT (SELECT coalesce(max(dim_vendor_key), 0) FROM dim_vendor)
    + row_number() OVER (ORDER BY vendor_id), vendor_id
FROM (SELECT DISTINCT vendor_id FROM sales WHERE vendor_id IS NOT NULL)
ANTI JOIN dim_vendor USING (vendor_id)
