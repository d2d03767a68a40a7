WITH days AS (
    SELECT store, unnest(generate_series(min(sale_day), max(sale_day), INTERVAL 1 DAY))::DATE
                      AS sale_day
    FROM dated_sales
    GROUP BY store
),
series AS (
    SELECT store AS store_name, sale_day, round(coalesce(sum(amount), 0), 2) AS net_revenue
    FROM days LEFT JOIN dated_sales USING (store, sale_day)
    GROUP BY store, sale_day
)
SELECT *,
       sum(net_revenue) OVER (by_day ROWS 6 PRECEDING) AS revenue_7d,
       sum(net_revenue) OVER (by_day ROWS 27 PRECEDING) AS revenue_28d,
       sum(net_revenue) OVER (PARTITION BY store_name, date_trunc('month', sale_day)
                              ORDER BY sale_day) AS month_to_date
FROM series
WINDOW by_day AS (PARTITION BY store_name ORDER BY sale_day)
