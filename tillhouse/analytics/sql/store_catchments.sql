WITH RECURSIVE visits AS (
    SELECT *, count(*) OVER (PARTITION BY store) AS customer_count
    FROM (SELECT DISTINCT store, customer_id FROM sales)
),
links AS (
    SELECT a.store, b.store AS other
    FROM visits a JOIN visits b ON a.customer_id = b.customer_id AND a.store <> b.store
    GROUP BY a.store, b.store, a.customer_count, b.customer_count
    HAVING count(*) >= 3 AND count(*) >= 0.15 * (a.customer_count + b.customer_count - count(*))
),
reachable(store, customer_count, other) AS (
    SELECT store, customer_count, store FROM visits
    UNION
    SELECT r.store, r.customer_count, l.other FROM reachable r JOIN links l ON l.store = r.other
)
SELECT store AS store_name, customer_count,
       (SELECT count(*) FROM links l WHERE l.store = r.store) AS link_count,
       min(other) AS catchment_name, count(*) AS catchment_size
FROM reachable r
GROUP BY store, customer_count
