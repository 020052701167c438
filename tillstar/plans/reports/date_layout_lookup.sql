-- The sales from 24 November to 3 December 2023.
SELECT * FROM source_sales WHERE sale_year * 10000 + sale_month * 100 + sale_day BETWEEN 20231124 AND 20231203
