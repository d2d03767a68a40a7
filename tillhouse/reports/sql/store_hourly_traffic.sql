SELECT store AS store_name, weekday_no, hour(transaction_date)::INTEGER AS hour_no,
       count(*) AS line_count, count(DISTINCT transaction_id) AS receipt_count, open_days,
       receipt_count / open_days AS receipts_per_day
FROM (SELECT *, isodow(sale_day)::INTEGER AS weekday_no,
             count(DISTINCT sale_day) OVER (PARTITION BY store, isodow(sale_day)) AS open_days
      FROM dated_sales)
GROUP BY store, weekday_no, hour_no, open_days
