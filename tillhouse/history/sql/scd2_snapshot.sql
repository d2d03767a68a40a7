WITH listed AS (
    SELECT customer_id, snapshot_at, max(loyalty_points) AS loyalty_points
    FROM loyalty_snapshots
    WHERE snapshot_at > ALL (SELECT greatest(valid_from, valid_to) FROM loyalty_history)
    GROUP BY ALL
),
times AS (
    SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS previous_at
    FROM (SELECT DISTINCT snapshot_at FROM listed)
),
-- What is open after each snapshot; a null time stands for the stored history.
open_after AS (
    SELECT * FROM listed
    UNION ALL BY NAME
    SELECT customer_id, loyalty_points FROM loyalty_history WHERE valid_to IS NULL
),
versions AS (
    SELECT * FROM loyalty_history
    UNION ALL
    SELECT customer_id, loyalty_points,
           md5(to_json([customer_id::VARCHAR, snapshot_at::VARCHAR])::VARCHAR),
           snapshot_at, snapshot_at, NULL
    FROM listed l JOIN times t USING (snapshot_at)
    WHERE NOT EXISTS (
        SELECT 1 FROM open_after o
        WHERE o.snapshot_at IS NOT DISTINCT FROM t.previous_at
          AND o.customer_id IS NOT DISTINCT FROM l.customer_id
          AND o.loyalty_points IS NOT DISTINCT FROM l.loyalty_points)
)
SELECT * REPLACE (coalesce(valid_to, (
    SELECT min(t.snapshot_at) FROM times t
    WHERE t.snapshot_at > v.valid_from AND NOT EXISTS (
        SELECT 1 FROM listed l
        WHERE l.snapshot_at = t.snapshot_at
          AND l.customer_id IS NOT DISTINCT FROM v.customer_id
          AND l.loyalty_points IS NOT DISTINCT FROM v.loyalty_points))) AS valid_to)
FROM versions v
