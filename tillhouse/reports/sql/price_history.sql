WITH days AS (
    SELECT store, product, sale_day, unit_price::VARCHAR::DECIMAL(38, 9) AS price
    FROM dated_sales
    WHERE unit_price IS NOT NULL
    GROUP BY store, product, sale_day, price
    QUALIFY row_number() OVER (PARTITION BY store, product, sale_day
                               ORDER BY count(*) DESC, price) = 1
),
periods AS (
    SELECT store, product, price, min(sale_day) AS valid_from, count(*) AS selling_days
    FROM (SELECT *, row_number() OVER (PARTITION BY store, product ORDER BY sale_day)
                  - row_number() OVER (PARTITION BY store, product, price ORDER BY sale_day) AS run
          FROM days)
    GROUP BY store, product, price, run
)
SELECT store AS store_name, product AS product_name, valid_from,
       lead(valid_from) OVER shelf AS valid_to, price AS unit_price,
       lag(price) OVER shelf AS previous_price, selling_days
FROM periods
WINDOW shelf AS (PARTITION BY store, product ORDER BY valid_from)
