SELECT r.sale_day, r.raw_rows, count(f.transaction_key) AS fact_rows,
       count(*) FILTER (f._ingested_at = (SELECT max(_ingested_at) FROM next_extract))
           AS refreshed_rows,
       round(coalesce(sum(f.final_amount), 0), 2) AS net_revenue
FROM (SELECT sale_day, count(*) AS raw_rows FROM keyed_logs WHERE log = 'both' GROUP BY ALL) r
LEFT JOIN (SELECT * FROM ranked_logs WHERE log = 'both' AND delivery_rank = 1) f
       ON f.sale_day IS NOT DISTINCT FROM r.sale_day
GROUP BY r.sale_day, r.raw_rows
