WITH gaps AS (
    SELECT transaction_id, store_name, product_name, _ingested_at,
           round(total_amount - unit_price * quantity, 2)::DECIMAL(38, 2) AS total_gap,
           round(final_amount + discount_amount - total_amount, 2)::DECIMAL(38, 2) AS final_gap
    FROM (SELECT transaction_id, store_name, product_name, _ingested_at,
                 COLUMNS('quantity|_price|_amount')::VARCHAR::DECIMAL(24, 9)
          FROM raw_grocery_transactions)
)
SELECT * FROM gaps WHERE abs(total_gap) > 0.01 OR abs(final_gap) > 0.01
