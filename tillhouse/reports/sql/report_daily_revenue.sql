SELECT transaction_date, store_name, product_name,
       sum(total_revenue) AS total_revenue, sum(net_revenue) AS net_revenue
FROM summary
GROUP BY ALL
