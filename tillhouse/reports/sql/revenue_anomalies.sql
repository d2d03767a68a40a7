WITH days AS (
    SELECT store, sale_day, round(sum(amount), 2) AS net_revenue FROM dated_sales GROUP BY ALL
),
centred AS (
    SELECT *,
           median(net_revenue::DECIMAL(38, 4)) OVER (PARTITION BY store, isodow(sale_day)) AS usual
    FROM days
),
spread AS (
    SELECT *, median(abs(net_revenue - usual)) OVER peers AS deviation,
           count(*) OVER peers AS peer_count
    FROM centred
    WINDOW peers AS (PARTITION BY store, isodow(sale_day))
)
SELECT store AS store_name, sale_day, net_revenue, usual::DOUBLE AS usual_revenue,
       deviation::DOUBLE AS usual_deviation,
       peer_count >= 5 AND deviation > 0 AND abs(net_revenue - usual) > 5 * deviation AS is_anomaly
FROM spread
