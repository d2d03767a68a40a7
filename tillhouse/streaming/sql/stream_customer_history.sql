WITH starts AS (
    SELECT *
    FROM (SELECT customer_id, snapshot_at, max(loyalty_points) AS loyalty_points
          FROM loyalty_snapshots
          GROUP BY ALL)
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY snapshot_at)
    QUALIFY row_number() OVER by_time = 1
         OR loyalty_points IS DISTINCT FROM lag(loyalty_points) OVER by_time
)
SELECT customer_id, loyalty_points, snapshot_at AS valid_from,
       lead(snapshot_at) OVER (PARTITION BY customer_id ORDER BY snapshot_at) AS valid_to
FROM starts
