WITH versions AS (
    SELECT *, coalesce(valid_to <= valid_from, false) AS is_empty FROM loyalty_history
),
reached AS (
    SELECT *, max(coalesce(valid_to, TIMESTAMP 'infinity')) OVER (
               PARTITION BY customer_id, is_empty ORDER BY valid_from
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM versions
)
SELECT customer_id, count(*) AS version_count,
       count(*) FILTER (valid_to IS NULL) AS open_count,
       count(*) FILTER (is_empty) AS empty_count,
       count(*) FILTER (NOT is_empty AND valid_from < latest_end) AS overlap_count,
       count(*) FILTER (NOT is_empty AND valid_from > latest_end) AS gap_count,
       empty_count = 0 AND overlap_count = 0 AS is_sound
FROM reached
GROUP BY customer_id
