-- The fact rows pointed to the lowest key of their store.
WITH store_keys AS (
    SELECT store_id, min(dim_store_key) AS dim_store_key FROM dim_store GROUP BY store_id
)
SELECT fact.* REPLACE (coalesce(survivor.dim_store_key, fact.dim_store_key) AS dim_store_key),
    survivor.store_id, survivor.store_name
FROM fact_sales AS fact
LEFT JOIN dim_store AS member ON member.dim_store_key = fact.dim_store_key
LEFT JOIN store_keys ON store_keys.store_id = member.store_id
LEFT JOIN dim_store AS survivor ON survivor.dim_store_key = store_keys.dim_store_key
