-- Each sale as a line in the delivery format.
SELECT transaction_id, sale_year, sale_month,
    array_to_string([
        CASE WHEN regexp_matches(field, '^$|[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"' ELSE field END
        FOR field IN [
            store_id, vendor_id, product_sku, revenue::VARCHAR, units_sold::VARCHAR, transaction_id,
            sale_day::VARCHAR, sale_month::VARCHAR, sale_year::VARCHAR, sale_quarter::VARCHAR, store_name,
            vendor_name, category, product_brand, discount_applied::VARCHAR, customer_segment, sales_channel
        ]
    ], ',') AS line_text
FROM source_sales
