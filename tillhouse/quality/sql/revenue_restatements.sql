WITH valid AS (SELECT * FROM ranked_logs WHERE log = 'stored' AND sale_day IS NOT NULL),
as_of AS (
    SELECT d.sale_day, d.ingestion_date, arg_min(v.final_amount, v.delivery_rank) AS final_amount
    FROM (SELECT DISTINCT sale_day, ingestion_date FROM valid) d
    JOIN valid v ON v.sale_day = d.sale_day AND v.ingestion_date <= d.ingestion_date
    GROUP BY d.sale_day, d.ingestion_date,
             customer_id, store_name, transaction_date, product_name, aisle
),
totals AS (
    SELECT sale_day, ingestion_date, count(*) AS fact_count,
           round(sum(final_amount), 2) AS net_revenue
    FROM as_of
    GROUP BY ALL
)
SELECT *, net_revenue - lag(net_revenue) OVER (PARTITION BY sale_day ORDER BY ingestion_date)
              AS revenue_change
FROM totals
