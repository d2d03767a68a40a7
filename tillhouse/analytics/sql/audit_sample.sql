SELECT store AS store_name, transaction_id, count(*) AS line_count,
       round(coalesce(sum(amount), 0), 2) AS net_amount,
       greatest(count(*) OVER (PARTITION BY store) / 20, 1) AS sample_weight
FROM source_lines
WHERE store IS NOT NULL AND transaction_id IS NOT NULL
GROUP BY store, transaction_id
QUALIFY row_number() OVER (PARTITION BY store ORDER BY md5(transaction_id)) <= 20
