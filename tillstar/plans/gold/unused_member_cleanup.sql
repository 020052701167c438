-- The members without a fact row or a landed row, except the one with each dimension's greatest key.
SELECT 'transaction' AS dimension_name, transaction_id AS business_key, dim_transaction_key AS member_key
FROM dim_transaction ANTI JOIN fact_sales USING (dim_transaction_key) ANTI JOIN bronze_sales USING (transaction_id)
WHERE dim_transaction_key < (SELECT max(dim_transaction_key) FROM dim_transaction)
UNION ALL
SELECT 'product' AS dimension_name, product_sku AS business_key, dim_product_key AS member_key
FROM dim_product ANTI JOIN fact_sales USING (dim_product_key) ANTI JOIN bronze_sales USING (product_sku)
WHERE dim_product_key < (SELECT max(dim_product_key) FROM dim_product)
UNION ALL
SELECT 'store' AS dimension_name, store_id AS business_key, dim_store_key AS member_key
FROM dim_store ANTI JOIN fact_sales USING (dim_store_key) ANTI JOIN bronze_sales USING (store_id)
WHERE dim_store_key < (SELECT max(dim_store_key) FROM dim_store)
UNION ALL
SELECT 'vendor' AS dimension_name, vendor_id AS business_key, dim_vendor_key AS member_key
FROM dim_vendor ANTI JOIN fact_sales USING (dim_vendor_key) ANTI JOIN bronze_sales USING (vendor_id)
WHERE dim_vendor_key < (SELECT max(dim_vendor_key) FROM dim_vendor)
