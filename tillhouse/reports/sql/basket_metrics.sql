SELECT store AS store_name, sale_day, count(*) AS basket_count, avg(lines) AS avg_lines,
       (((sum(worth) * 1000000000)::HUGEINT // count(*) + 5000000) // 10000000)
           ::DECIMAL(36, 0) * 0.01 AS avg_value,
       round(list(worth ORDER BY worth)[(count(*) + 1) // 2], 2) AS median_value,
       round(max(worth), 2) AS max_value
FROM (SELECT store, sale_day, transaction_id, count(*) AS lines, sum(amount) AS worth
      FROM dated_sales
      WHERE transaction_id IS NOT NULL
      GROUP BY ALL)
GROUP BY store, sale_day
