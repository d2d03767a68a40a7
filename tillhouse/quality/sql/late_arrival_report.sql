WITH lines AS (
    SELECT store, (min(ingestion_date) - sale_day)::INTEGER AS lag_days
    FROM keyed
    WHERE store IS NOT NULL AND sale_day IS NOT NULL
    GROUP BY customer_id, store_name, transaction_date, product_name, aisle, store, sale_day
)
SELECT store AS store_name, count(*) AS line_count, count(*) FILTER (lag_days > 1) AS late_count,
       list(lag_days ORDER BY lag_days)[(count(*) + 1) // 2] AS median_lag,
       list(lag_days ORDER BY lag_days)[(count(*) * 99 + 99) // 100] AS p99_lag,
       max(lag_days) AS max_lag
FROM lines
GROUP BY store
