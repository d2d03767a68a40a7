SELECT store AS store_name, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS line_count, round(sum(amount), 2) AS net_revenue
FROM (SELECT store, amount,
             time_bucket(INTERVAL 15 MINUTE, transaction_date) - to_minutes(unnest([0, 15, 30, 45]))
                 AS window_start
      FROM dated_sales)
GROUP BY store, window_start
