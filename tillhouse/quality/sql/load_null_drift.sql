WITH days AS (
    SELECT ingestion_date, column_name, count(*) AS row_count,
           count(*) FILTER (is_missing) AS null_count
    FROM (SELECT ingestion_date,
                 COLUMNS(* EXCLUDE (_ingested_at, _source_file, ingestion_date)) IS NULL
          FROM raw_grocery_transactions)
    UNPIVOT (is_missing FOR column_name IN (COLUMNS(* EXCLUDE ingestion_date)))
    GROUP BY ALL
)
SELECT d.*, d.null_count / d.row_count AS null_share,
       sum(b.null_count) / sum(b.row_count) AS usual_share,
       coalesce(d.null_count >= 10 AND null_share > 3 * usual_share, false) AS has_drifted
FROM days d
LEFT JOIN days b
  ON b.column_name = d.column_name AND d.ingestion_date - b.ingestion_date BETWEEN 1 AND 28
GROUP BY d.ingestion_date, d.column_name, d.row_count, d.null_count
