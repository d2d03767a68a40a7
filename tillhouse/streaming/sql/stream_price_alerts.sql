SELECT transaction_id, store_name, transaction_date, product_name, aisle, price AS unit_price,
       avg_unit_price AS reference_price, if(price < avg_unit_price, 'low', 'high') AS direction
FROM (SELECT *, unit_price::VARCHAR::DECIMAL(38, 9) AS price FROM source_lines)
JOIN products USING (product, product_aisle)
WHERE avg_unit_price > 0 AND (price * 2 < avg_unit_price OR price > avg_unit_price * 2)
