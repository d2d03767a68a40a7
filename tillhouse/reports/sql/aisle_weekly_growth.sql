WITH weeks AS (
    SELECT store, product_aisle, week_start, round(sum(amount), 2) AS revenue
    FROM dated_sales
    GROUP BY ALL
)
SELECT w.store AS store_name, w.product_aisle AS aisle, w.week_start, w.revenue AS net_revenue,
       coalesce(p.revenue, 0) AS previous_revenue,
       w.revenue::DOUBLE / nullif(p.revenue, 0)::DOUBLE - 1 AS growth,
       w.revenue::DOUBLE
           / nullif(sum(w.revenue) OVER (PARTITION BY w.store, w.week_start), 0)::DOUBLE
           AS store_share
FROM weeks w
LEFT JOIN weeks p ON p.store = w.store AND p.product_aisle = w.product_aisle
                 AND p.week_start = w.week_start - 7
