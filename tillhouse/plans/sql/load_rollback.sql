WITH lines AS (
    SELECT sale_day,
           arg_min(ingestion_date, delivery_rank) = DATE '2025-02-08' AS is_affected,
           arg_min(final_amount, delivery_rank) AS earlier,
           arg_min(final_amount, delivery_rank) FILTER (ingestion_date <> DATE '2025-02-08') AS later
    FROM ranked_logs
    WHERE log = 'stored'
    GROUP BY sale_day, customer_id, store_name, transaction_date, product_name, aisle
)
SELECT sale_day,
       count(*) FILTER (is_withdrawn) AS withdrawn_rows,
       count(*) FILTER (NOT is_withdrawn) AS staged_rows,
       count(later) FILTER (is_affected) AS facts_reverted,
       count(earlier) - count(later) AS facts_removed,
       count(later) AS fact_rows,
       coalesce(round(sum(earlier), 2), 0) AS revenue_before,
       coalesce(round(sum(later), 2), 0) AS revenue_after
FROM (SELECT sale_day, ingestion_date = DATE '2025-02-08' AS is_withdrawn FROM keyed
      UNION ALL BY NAME
      FROM lines)
GROUP BY sale_day
