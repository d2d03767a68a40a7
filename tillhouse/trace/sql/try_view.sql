SELECT snapshot_at, count(*) AS row_count, sum(loyalty_points)::BIGINT AS total_points
FROM loyalty_snapshots
GROUP BY snapshot_at
