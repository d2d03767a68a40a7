SELECT *, (sum(points_earned) OVER by_time)::BIGINT AS running_points,
       (sum(points_earned) OVER (
            by_time RANGE INTERVAL '27 days 23:59:59.999999' PRECEDING))::BIGINT AS points_28d
FROM (SELECT customer_id, transaction_date,
             coalesce(sum(loyalty_points), 0)::BIGINT AS points_earned
      FROM dated_sales
      GROUP BY ALL)
WINDOW by_time AS (PARTITION BY customer_id ORDER BY transaction_date)
