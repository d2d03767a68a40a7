WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS product_baskets FROM baskets)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_count,
       count(*) / a.product_baskets AS confidence_ab, count(*) / b.product_baskets AS confidence_ba,
       count(*) / a.product_baskets
           / (b.product_baskets / (SELECT count(DISTINCT transaction_id) FROM baskets)) AS lift
FROM counted a JOIN counted b ON a.transaction_id = b.transaction_id AND a.product < b.product
GROUP BY a.product, b.product, a.product_baskets, b.product_baskets
HAVING count(*) >= 5
