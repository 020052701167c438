-- The sales of two stores.
SELECT * FROM source_sales WHERE store_id IN ('ST10001', 'ST10042')
