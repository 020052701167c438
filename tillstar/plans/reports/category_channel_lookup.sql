-- The sales of a category, of a channel, and of both.
SELECT 'category' AS lookup_name, * FROM source_sales WHERE category = 'Imaging'
UNION ALL
SELECT 'channel', * FROM source_sales WHERE sales_channel = 'Online'
UNION ALL
SELECT 'both', * FROM source_sales WHERE category = 'Imaging' AND sales_channel = 'Online'
