SELECT _ingested_at, count(*) AS row_count, count(*) FILTER (null_key) AS null_key_rows,
       count(*) FILTER (bad_amount) AS bad_amount_rows,
       count(*) FILTER (null_key OR bad_amount) AS rejected_rows,
       count(*) FILTER (ingestion_date - transaction_date::DATE > 1) AS late_rows,
       rejected_rows * 10 > row_count AS alert
FROM (SELECT *, customer_id IS NULL OR store_name || product_name || aisle IS NULL AS null_key,
             coalesce(final_amount < 0, true) AS bad_amount
      FROM raw_grocery_transactions)
GROUP BY _ingested_at
