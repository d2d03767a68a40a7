WITH fates AS (
    SELECT ingestion_date, final_amount, 0 AS delivery_rank FROM keyed WHERE NOT is_valid
    UNION ALL
    SELECT ingestion_date, final_amount, delivery_rank FROM ranked_logs WHERE log = 'stored'
)
SELECT ingestion_date, count(*) AS raw_rows,
       count(*) FILTER (delivery_rank = 0) AS rejected_rows,
       count(*) FILTER (delivery_rank > 1) AS superseded_rows,
       count(*) FILTER (delivery_rank = 1) AS fact_rows,
       coalesce(sum(final_amount), 0) AS raw_amount,
       coalesce(sum(final_amount) FILTER (delivery_rank = 0), 0) AS rejected_amount,
       coalesce(sum(final_amount) FILTER (delivery_rank > 1), 0) AS superseded_amount,
       coalesce(sum(final_amount) FILTER (delivery_rank = 1), 0) AS fact_amount
FROM fates
GROUP BY ingestion_date
