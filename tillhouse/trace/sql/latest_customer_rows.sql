SELECT * FROM staged
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY transaction_date DESC, _ingested_at DESC, loyalty_points DESC, store_name DESC,
             aisle DESC, product_name DESC, quantity DESC, unit_price DESC, total_amount DESC,
             discount_amount DESC, final_amount DESC) = 1
