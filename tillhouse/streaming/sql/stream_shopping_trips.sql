WITH starts AS (
    SELECT DISTINCT customer_id, store, transaction_date AS trip_start
    FROM dated_sales s
    WHERE NOT EXISTS (
        SELECT 1 FROM dated_sales e
        WHERE e.customer_id = s.customer_id AND e.store = s.store
          AND e.transaction_date < s.transaction_date
          AND e.transaction_date >= s.transaction_date - INTERVAL 30 MINUTE)
)
SELECT s.customer_id, s.store AS store_name, trip_start, max(transaction_date) AS trip_end,
       count(*) AS line_count, round(sum(amount), 2) AS net_spend
FROM dated_sales s
ASOF JOIN starts t
  ON t.customer_id = s.customer_id AND t.store = s.store AND s.transaction_date >= t.trip_start
GROUP BY s.customer_id, s.store, trip_start
