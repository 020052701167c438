-- Vendor ids grouped through chains of shared names. This transitive closure suits test data only.
WITH RECURSIVE names AS (
    SELECT DISTINCT vendor_id,
        translate(trim(vendor_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM source_sales
), reached (vendor_id, other_id) AS (
    SELECT vendor_id, vendor_id FROM names
    UNION
    SELECT reached.vendor_id, namesake.vendor_id
    FROM reached
    JOIN names ON names.vendor_id = reached.other_id AND names.name <> ''
    JOIN names AS namesake ON namesake.name = names.name
), vendors AS (
    SELECT * FROM (SELECT vendor_id, min(other_id) AS group_vendor_id FROM reached GROUP BY vendor_id)
    JOIN (SELECT vendor_id, sum(revenue) AS revenue FROM source_sales GROUP BY vendor_id) USING (vendor_id)
)
SELECT vendor_id, group_vendor_id, count(*) OVER firm AS group_size,
    (sum(revenue) OVER firm)::DECIMAL(20, 2) AS group_revenue
FROM vendors
WINDOW firm AS (PARTITION BY group_vendor_id)
