WITH days AS (
    SELECT unnest(generate_series(min(valid_from)::DATE, max(greatest(valid_from, valid_to))::DATE,
                                  INTERVAL 1 DAY))::DATE AS balance_day
    FROM loyalty_history
),
held AS (
    SELECT balance_day, valid_from, loyalty_points
    FROM days JOIN loyalty_history
      ON valid_from < balance_day + 1
     AND coalesce(valid_to, TIMESTAMP 'infinity') >= balance_day + 1
    QUALIFY row_number() OVER (PARTITION BY balance_day, customer_id
                               ORDER BY valid_from DESC, loyalty_points DESC NULLS LAST) = 1
)
SELECT balance_day, count(valid_from) AS customer_count,
       coalesce(sum(loyalty_points), 0)::BIGINT AS total_points
FROM days LEFT JOIN held USING (balance_day)
GROUP BY balance_day
