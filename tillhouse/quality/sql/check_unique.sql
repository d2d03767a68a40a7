SELECT transaction_key, sum(n)::BIGINT AS row_count, count(*) AS load_count,
       max(n) AS max_rows_in_load
FROM (SELECT transaction_key, _ingested_at, count(*) AS n FROM keyed WHERE is_valid GROUP BY ALL)
GROUP BY transaction_key
HAVING sum(n) > 1
