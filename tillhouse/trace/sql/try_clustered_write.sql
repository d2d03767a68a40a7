SELECT sale_day, store_key, product_key, count(*) AS row_count FROM facts GROUP BY ALL
