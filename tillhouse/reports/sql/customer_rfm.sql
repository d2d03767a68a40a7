SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY sale_days) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY net_spend) - 1) // count(*) OVER ())::INT AS m_score
FROM (SELECT customer_id, (max(max(sale_day)) OVER () - max(sale_day))::INT AS recency_days,
             count(DISTINCT sale_day) AS sale_days, round(sum(amount), 2) AS net_spend
      FROM dated_sales
      GROUP BY customer_id)
