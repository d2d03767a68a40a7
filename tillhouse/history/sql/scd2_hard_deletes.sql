WITH listed AS (
    SELECT customer_id, snapshot_at, max(loyalty_points) AS last_points
    FROM loyalty_snapshots
    GROUP BY ALL
),
followed AS (
    SELECT customer_id,
           (SELECT min(snapshot_at) FROM listed n WHERE n.snapshot_at > l.snapshot_at)
               AS deleted_at,
           last_points,
           (SELECT min(snapshot_at) FROM listed n
            WHERE n.snapshot_at > l.snapshot_at
              AND n.customer_id IS NOT DISTINCT FROM l.customer_id) AS returned_at
    FROM listed l
)
SELECT * FROM followed WHERE deleted_at IS DISTINCT FROM returned_at
