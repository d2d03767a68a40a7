WITH priced AS (
    SELECT *, round(unit_price::VARCHAR::DECIMAL(38, 9), 2) AS price,
           quantity::VARCHAR::DECIMAL(28, 6) AS units, row_number() OVER () AS row_no
    FROM source_lines
),
purchases AS (
    SELECT customer_id, product, transaction_date, sum(units) AS units, max(price) AS price
    FROM priced
    WHERE quantity > 0
    GROUP BY ALL
),
matched AS (
    SELECT r.*, p.transaction_date AS bought_at, p.units AS bought, p.price AS price_paid
    FROM priced r
    LEFT JOIN purchases p
      ON p.customer_id = r.customer_id AND p.product = r.product
     AND p.transaction_date <= r.transaction_date
    WHERE r.quantity < 0
    QUALIFY row_number() OVER (PARTITION BY r.row_no ORDER BY p.transaction_date DESC) = 1
)
SELECT transaction_id, customer_id, product AS product_name, transaction_date AS returned_at,
       -quantity AS quantity_returned, price AS price_refunded, bought_at,
       bought::DOUBLE AS quantity_bought, price_paid,
       CASE WHEN bought_at IS NULL THEN 'no_purchase'
            WHEN sum(-units) OVER (
                     PARTITION BY customer_id, product, bought_at
                     ORDER BY transaction_date, transaction_id NULLS FIRST, quantity DESC,
                              price NULLS FIRST
                     ROWS UNBOUNDED PRECEDING) > bought THEN 'more_than_bought'
            WHEN price > price_paid THEN 'above_price_paid'
            ELSE 'ok' END AS finding
FROM matched
