WITH weekly AS (
    SELECT store, product, week_start, round(sum(amount), 2) AS revenue, sum(units) AS units
    FROM (SELECT *, (quantity::VARCHAR::DECIMAL(30, 3) * 1000)::BIGINT AS units FROM dated_sales)
    WHERE units > 0
    GROUP BY ALL
),
shelves AS (
    SELECT store, week_start, b.revenue AS earlier, n.revenue AS later,
           ((n.units - b.units) * (b.revenue * 100)::HUGEINT // b.units)::DECIMAL(36, 0) * 0.01
               AS volume
    FROM weekly n
    FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM weekly) b
        USING (store, product, week_start)
),
takings AS (SELECT store, week_start, round(sum(amount), 2) AS revenue FROM dated_sales GROUP BY ALL),
store_weeks AS (
    SELECT store, week_start, coalesce(b.revenue, 0) AS previous_revenue,
           coalesce(n.revenue, 0) AS net_revenue
    FROM takings n
    FULL JOIN (SELECT * REPLACE (week_start + 7 AS week_start) FROM takings) b
        USING (store, week_start)
)
SELECT store AS store_name, week_start, previous_revenue,
       coalesce(sum(volume), 0) AS volume_effect,
       coalesce(sum(later - earlier - volume), 0) AS price_effect,
       coalesce(sum(later) FILTER (earlier IS NULL), 0) AS new_products,
       coalesce(-sum(earlier) FILTER (later IS NULL), 0) AS dropped_products,
       net_revenue - coalesce(sum(later), 0) - previous_revenue + coalesce(sum(earlier), 0)
           AS other_effect,
       net_revenue
FROM store_weeks LEFT JOIN shelves USING (store, week_start)
WHERE week_start <= (SELECT max(week_start) FROM dated_sales)
GROUP BY store, week_start, previous_revenue, net_revenue
