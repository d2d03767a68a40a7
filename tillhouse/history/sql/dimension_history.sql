WITH times(number, taken_at) AS (
    VALUES (1, TIMESTAMP '2025-02-01'), (2, TIMESTAMP '2025-03-17'),
           (3, TIMESTAMP '2025-03-21'), (4, TIMESTAMP '2025-03-24')
),
listings AS (
    SELECT number, taken_at, product, product_aisle, count(*) AS row_count,
           (sign(sum(unit_price))
            * (((abs(sum(unit_price)) * 1000000000)::HUGEINT // nullif(count(unit_price), 0)
                + 5000000) // 10000000))::DECIMAL(36, 0) * 0.01 AS avg_unit_price
    FROM times
    JOIN keyed_logs
      ON log = if(number = 4, 'extract', 'stored') AND (number > 2 OR _ingested_at < taken_at)
    WHERE product IS NOT NULL
    GROUP BY ALL
),
versions AS (
    SELECT product, product_aisle, avg_unit_price, arg_min(row_count, number) AS row_count,
           min(taken_at) AS valid_from, max(number) + 1 AS number
    FROM (SELECT *, number - row_number() OVER (
                     PARTITION BY product, product_aisle, avg_unit_price ORDER BY number) AS run
          FROM listings)
    GROUP BY product, product_aisle, avg_unit_price, run
)
SELECT product AS product_name, product_aisle AS aisle, avg_unit_price, row_count, valid_from,
       taken_at AS valid_to
FROM versions LEFT JOIN times USING (number)
