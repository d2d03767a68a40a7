WITH as_of AS (
    SELECT d.customer_id, d.ingestion_date, s.loyalty_points
    FROM (SELECT DISTINCT customer_id, ingestion_date FROM staged) d
    JOIN staged s ON s.customer_id IS NOT DISTINCT FROM d.customer_id
                 AND s.ingestion_date <= d.ingestion_date
    QUALIFY row_number() OVER (
        PARTITION BY d.customer_id, d.ingestion_date
        ORDER BY s.transaction_date DESC NULLS LAST, s._ingested_at DESC,
                 s.loyalty_points DESC NULLS LAST) = 1
),
starts AS (
    SELECT * FROM as_of
    WINDOW days AS (PARTITION BY customer_id ORDER BY ingestion_date)
    QUALIFY row_number() OVER days = 1
         OR loyalty_points IS DISTINCT FROM lag(loyalty_points) OVER days
)
SELECT customer_id, loyalty_points, ingestion_date AS valid_from,
       lead(ingestion_date) OVER (PARTITION BY customer_id ORDER BY ingestion_date) AS valid_to
FROM starts
