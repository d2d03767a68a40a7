SELECT store AS store_name, week_start,
       (row_number() OVER (PARTITION BY store, week_start
                           ORDER BY round(sum(amount), 2) DESC, product))::INTEGER AS revenue_rank,
       product AS product_name, count(*) AS line_count, round(sum(amount), 2) AS net_revenue
FROM dated_sales
GROUP BY store, week_start, product
QUALIFY revenue_rank <= 10
