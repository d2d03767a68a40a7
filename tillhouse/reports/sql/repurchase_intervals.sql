SELECT product AS product_name, count(DISTINCT customer_id) AS buyer_count,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       count(gap) AS gap_count, avg(gap) AS mean_gap, median(gap) AS median_gap
FROM (SELECT *, sale_day - lag(sale_day) OVER (PARTITION BY product, customer_id ORDER BY sale_day)
                    AS gap
      FROM (SELECT DISTINCT product, customer_id, sale_day FROM dated_sales))
GROUP BY product
