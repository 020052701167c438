-- Per dimension, its members and the fact rows that do and do not point to one.
WITH members (dimension, key, business_key) AS (
    SELECT 'transaction', dim_transaction_key, transaction_id FROM dim_transaction
    UNION ALL SELECT 'product', dim_product_key, product_sku FROM dim_product
    UNION ALL SELECT 'store', dim_store_key, store_id FROM dim_store
    UNION ALL SELECT 'vendor', dim_vendor_key, vendor_id FROM dim_vendor
), uses (dimension, key) AS (
    SELECT 'transaction', dim_transaction_key FROM fact_sales
    UNION ALL SELECT 'product', dim_product_key FROM fact_sales
    UNION ALL SELECT 'store', dim_store_key FROM fact_sales
    UNION ALL SELECT 'vendor', dim_vendor_key FROM fact_sales
), doubled AS (
    SELECT dimension FROM members GROUP BY dimension, business_key HAVING count(*) > 1
)
SELECT name AS dimension_name,
    (SELECT count(*) FROM members WHERE dimension = name) AS member_count,
    (SELECT coalesce(max(key), 0) FROM members WHERE dimension = name) AS max_key,
    (SELECT count(*) FROM doubled WHERE dimension = name) AS doubled_business_keys,
    (SELECT count(*) FROM members ANTI JOIN uses USING (dimension, key) WHERE dimension = name) AS unused_members,
    (SELECT count(*) FROM uses WHERE dimension = name AND key IS NULL) AS null_references,
    (SELECT count(key) FROM uses ANTI JOIN members USING (dimension, key) WHERE dimension = name) AS orphan_references,
    (SELECT count(*) FROM uses SEMI JOIN members USING (dimension, key) WHERE dimension = name) AS good_references
FROM (VALUES ('transaction'), ('product'), ('store'), ('vendor')) AS dimensions (name)
