WITH RECURSIVE singles AS (
    SELECT product, list(transaction_id) AS holders,
           (SELECT count(DISTINCT transaction_id) FROM baskets) AS total
    FROM baskets
    GROUP BY product
),
frequent(products, holders, total) AS (
    SELECT [product], holders, total FROM singles
    WHERE len(holders) >= 5 AND len(holders) * 1000 >= total
    UNION ALL
    SELECT list_append(f.products, s.product), list_intersect(f.holders, s.holders) AS common,
           f.total
    FROM frequent f JOIN singles s ON s.product > f.products[-1]
    WHERE len(f.products) < 5 AND len(common) >= 5 AND len(common) * 1000 >= f.total
)
SELECT products, len(products)::INTEGER AS set_size, len(holders) AS basket_count,
       len(holders) / total AS support
FROM frequent
