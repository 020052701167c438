-- The transactions with more than one row in bronze.
SELECT transaction_id,
    count(*) AS row_count,
    count(DISTINCT load_id) AS load_count,
    count(DISTINCT (
        store_id, vendor_id, product_sku, revenue, units_sold, sale_day, sale_month, sale_year, sale_quarter,
        store_name, vendor_name, category, product_brand, discount_applied, customer_segment, sales_channel
    )) AS version_count,
    min(load_id) AS first_load_id,
    max(load_id) AS last_load_id,
    (sum(coalesce(revenue, 0)) - arg_max(coalesce(revenue, 0), load_id))::DECIMAL(20, 2) AS surplus_revenue
FROM bronze_sales
GROUP BY transaction_id
HAVING count(*) > 1
