WITH ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank,
           sum(net_revenue) OVER best_first AS reached, sum(net_revenue) OVER () AS total
    FROM (SELECT product, product_aisle, round(sum(amount), 2) AS net_revenue
          FROM sales
          GROUP BY ALL)
    WINDOW best_first AS (ORDER BY net_revenue DESC, product, product_aisle)
)
SELECT product AS product_name, product_aisle AS aisle, net_revenue, revenue_rank,
       reached::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
       CASE WHEN reached - net_revenue < 0.80 * total THEN 'A'
            WHEN reached - net_revenue < 0.95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
