SELECT row_id,
       max(identifier) FILTER (column_name = 'customer_id') AS customer_id,
       u.store_name,
       max(instant) FILTER (column_name = 'transaction_date') AS transaction_date,
       u.aisle,
       u.product_name,
       max(whole) FILTER (column_name = 'quantity') AS quantity,
       max(amount) FILTER (column_name = 'unit_price') AS unit_price,
       max(amount) FILTER (column_name = 'total_amount') AS total_amount,
       max(amount) FILTER (column_name = 'discount_amount') AS discount_amount,
       max(amount) FILTER (column_name = 'final_amount') AS final_amount,
       max(whole) FILTER (column_name = 'loyalty_points') AS loyalty_points,
       coalesce(string_agg(column_name, ',' ORDER BY list_position(
                    ['transaction_date', 'quantity', 'unit_price', 'total_amount',
                     'discount_amount', 'final_amount', 'loyalty_points'], column_name))
                FILTER ("before" IS NOT NULL AND CASE
                    WHEN column_name = 'customer_id' THEN false
                    WHEN column_name = 'transaction_date' THEN instant IS NULL
                    WHEN column_name IN ('quantity', 'loyalty_points') THEN whole IS NULL
                    ELSE amount IS NULL END), '') AS bad_columns
FROM text_cells JOIN untyped_transactions u USING (row_id)
GROUP BY row_id, u.store_name, u.aisle, u.product_name
