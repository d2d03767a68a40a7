SELECT store AS store_name, max(ingestion_date) AS last_ingestion_date,
       max(sale_day) AS last_sale_day, greatest(max(silence), 0)::INTEGER AS longest_silence,
       ((SELECT max(ingestion_date) FROM keyed) - max(sale_day))::INTEGER AS days_behind,
       CASE WHEN max(sale_day) + 1 >= (SELECT max(ingestion_date) FROM keyed) THEN 'pass'
            WHEN max(sale_day) + 7 >= (SELECT max(ingestion_date) FROM keyed) THEN 'warn'
            ELSE 'fail' END AS status
FROM (SELECT *, ingestion_date - 1
                    - lag(ingestion_date) OVER (PARTITION BY store ORDER BY ingestion_date)
                    AS silence
      FROM keyed
      WHERE store IS NOT NULL)
GROUP BY store
