-- The store dimension with names overwritten and new stores added.
WITH sales AS (
    SELECT * FROM bronze_sales QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_id DESC) = 1
), store_names AS (
    SELECT store_id, store_name
    FROM sales
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY store_name IS NULL,
            sale_year DESC NULLS LAST, sale_month DESC NULLS LAST, sale_day DESC NULLS LAST, transaction_id DESC
    ) = 1
)
SELECT dim_store_key, store_id, coalesce(store_names.store_name, dim_store.store_name) AS store_name
FROM dim_store LEFT JOIN store_names USING (store_id)
UNION ALL
SELECT (SELECT coalesce(max(dim_store_key), 0) FROM dim_store) + row_number() OVER (ORDER BY store_id),
    store_id, store_name
FROM store_names ANTI JOIN dim_store USING (store_id)
