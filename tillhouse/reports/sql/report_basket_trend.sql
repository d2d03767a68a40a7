SELECT *, (((net_revenue * 200)::HUGEINT + total_transactions) // (2 * total_transactions))
              ::DECIMAL(36, 0) * 0.01 AS avg_basket_value
FROM (SELECT transaction_date, sum(total_transactions)::BIGINT AS total_transactions,
             sum(net_revenue) AS net_revenue
      FROM summary
      GROUP BY transaction_date)
