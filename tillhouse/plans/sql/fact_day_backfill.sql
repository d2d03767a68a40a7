WITH kept AS (
    SELECT * FROM ranked_logs
    WHERE delivery_rank = 1
      AND log = CASE WHEN sale_day BETWEEN DATE '2025-02-03' AND DATE '2025-02-09'
                     THEN 'extract' ELSE 'stored' END
)
SELECT coalesce(b.sale_day, a.sale_day) AS sale_day,
       count(b.transaction_key) AS rows_before,
       count(a.transaction_key) AS rows_after,
       count(*) FILTER (a.transaction_key IS NULL) AS rows_deleted,
       round(coalesce(sum(b.final_amount), 0), 2) AS revenue_before,
       round(coalesce(sum(a.final_amount), 0), 2) AS revenue_after
FROM facts b FULL JOIN kept a ON a.transaction_key = b.transaction_key
GROUP BY 1
