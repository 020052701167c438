-- Each store's five nearest stores by Jaccard similarity. This brute-force form suits test data only.
WITH sold AS (
    SELECT *, count(*) OVER (PARTITION BY store_id) AS products
    FROM (SELECT DISTINCT store_id, product_sku FROM source_sales WHERE units_sold > 0)
), pairs AS (
    SELECT own.store_id, peer.store_id AS peer_store_id, count(*) AS shared_products,
        count(*) / (own.products + peer.products - count(*)) AS similarity
    FROM sold AS own JOIN sold AS peer ON peer.product_sku = own.product_sku AND peer.store_id <> own.store_id
    GROUP BY own.store_id, peer.store_id, own.products, peer.products
)
SELECT store_id,
    row_number() OVER (PARTITION BY store_id ORDER BY similarity DESC, peer_store_id)::INTEGER AS list_position,
    peer_store_id, shared_products, similarity
FROM pairs
QUALIFY list_position <= 5
