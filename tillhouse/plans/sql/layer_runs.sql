WITH points AS (
    SELECT log, customer_id, loyalty_points
    FROM staged_logs
    QUALIFY row_number() OVER (
        PARTITION BY log, customer_id
        ORDER BY transaction_date DESC NULLS LAST, _ingested_at DESC,
                 loyalty_points DESC NULLS LAST) = 1
),
-- The log that staging, the star schema and the history each reflect after a step.
steps(step, bronze, silver, history) AS (
    VALUES ('ingest', 'stored', 'stored', 'stored'), ('bronze', 'both', 'stored', 'stored'),
           ('silver', 'both', 'both', 'stored'), ('snapshot', 'both', 'both', 'both'),
           ('gold', 'both', 'both', 'both')
)
SELECT step,
       (SELECT count(*) FROM logs WHERE log = 'both') AS raw_rows,
       (SELECT count(*) FROM logs WHERE log = bronze) AS staging_rows,
       (SELECT count(*) FROM points WHERE log = silver) AS customer_rows,
       (SELECT count(DISTINCT store) FROM keyed_logs WHERE log = silver) AS store_rows,
       (SELECT count(DISTINCT [product, product_aisle]) FROM keyed_logs
        WHERE log = silver AND product IS NOT NULL) AS product_rows,
       (SELECT count(*) FROM ranked_logs WHERE log = silver AND delivery_rank = 1) AS fact_rows,
       (SELECT count(DISTINCT (customer_id, loyalty_points)) FROM points
        WHERE log IN ('stored', history)) AS history_rows,
       (SELECT count(*) FROM summaries WHERE log = silver) AS summary_rows
FROM steps
