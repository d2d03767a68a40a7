WITH sources(src, row_count, time_columns) AS (
    SELECT 'grocery_transactions', count(*), ['transaction_date'] FROM grocery_transactions
    UNION ALL SELECT 'untyped_transactions', count(*), [] FROM untyped_transactions
    UNION ALL SELECT 'loyalty_snapshots', count(*), ['snapshot_at'] FROM loyalty_snapshots
    UNION ALL SELECT 'loyalty_history', count(*), ['updated_at', 'valid_from', 'valid_to']
              FROM loyalty_history
),
steps AS (
    -- No two sources have the same columns, so a batch's shape is its source and its stamps.
    SELECT *, src || (partition_col IS NOT DISTINCT FROM 'ingestion_date') AS shape
    FROM ingest_specs LEFT JOIN sources USING (src)
),
judged AS (
    SELECT *, coalesce(
               row_count IS NOT NULL AND dest IS NOT NULL
               AND (partition_col IS NULL
                    OR list_contains(time_columns || ['ingestion_date', '_ingested_at'],
                                     partition_col))
               AND shape = first(shape) OVER (PARTITION BY dest ORDER BY step_no), false) AS works
    FROM steps
),
stopped AS (
    SELECT *, CASE sign(step_no - min(step_no) FILTER (NOT works) OVER ())
                   WHEN 0 THEN 'failed' WHEN 1 THEN 'skipped' ELSE 'loaded' END AS status
    FROM judged
)
SELECT step_no, src, dest, status,
       CASE WHEN status = 'loaded' THEN row_count END AS rows_extracted,
       CASE WHEN status = 'loaded'
            THEN sum(row_count) OVER (PARTITION BY dest ORDER BY step_no) END::BIGINT
           AS rows_in_dest
FROM stopped
