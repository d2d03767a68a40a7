SELECT transaction_id, l.customer_id, transaction_date, product_name, final_amount,
       h.loyalty_points AS points_at_sale, h.valid_from AS version_from
FROM (SELECT *, row_number() OVER () AS row_no FROM grocery_transactions) l
LEFT JOIN loyalty_history h
       ON h.customer_id = l.customer_id AND h.valid_from <= transaction_date
      AND coalesce(h.valid_to, TIMESTAMP 'infinity') > transaction_date
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY h.valid_from DESC, h.loyalty_points DESC NULLS LAST) = 1
