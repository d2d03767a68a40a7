SELECT unnest(['dashboard_sales_summary', 'dashboard_daily_revenue', 'dashboard_discount_impact',
               'dashboard_loyalty_points', 'dashboard_basket_trend']) AS data_set,
       unnest(sizes) AS row_count,
       unnest([lines, NULL, NULL, lines, lines]) AS total_transactions,
       unnest([gross, gross, gross, NULL, NULL]) AS total_revenue,
       unnest([net, net, NULL, NULL, net]) AS net_revenue
FROM (SELECT [count(*), count(DISTINCT (transaction_date, store_name, product_name)),
              count(DISTINCT (store_name, product_aisle)),
              count(DISTINCT (product_name, product_aisle)),
              count(DISTINCT [transaction_date])] AS sizes,
             sum(total_transactions)::BIGINT AS lines, sum(total_revenue) AS gross,
             sum(net_revenue) AS net
      FROM summary)
