WITH states AS (
    SELECT *, dense_rank() OVER (
               ORDER BY customer_id, store_name, transaction_date, product_name, aisle) AS line_no
    FROM raw_grocery_transactions
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, store_name, transaction_date, product_name, aisle, _ingested_at
        ORDER BY quantity DESC NULLS LAST, unit_price DESC NULLS LAST, total_amount DESC NULLS LAST,
                 discount_amount DESC NULLS LAST, final_amount DESC NULLS LAST,
                 loyalty_points DESC NULLS LAST) = 1
),
compared AS (
    SELECT n.*, o.final_amount AS old_final_amount,
           CASE WHEN o.line_no IS NOT NULL THEN concat_ws(',',
               if(n.quantity IS DISTINCT FROM o.quantity, 'quantity', NULL),
               if(n.unit_price IS DISTINCT FROM o.unit_price, 'unit_price', NULL),
               if(n.total_amount IS DISTINCT FROM o.total_amount, 'total_amount', NULL),
               if(n.discount_amount IS DISTINCT FROM o.discount_amount, 'discount_amount', NULL),
               if(n.final_amount IS DISTINCT FROM o.final_amount, 'final_amount', NULL),
               if(n.loyalty_points IS DISTINCT FROM o.loyalty_points, 'loyalty_points', NULL))
           END AS changed_columns
    FROM states n
    ASOF LEFT JOIN states o ON o.line_no = n.line_no AND n._ingested_at > o._ingested_at
)
SELECT customer_id, store_name, transaction_date, product_name, aisle,
       row_number() OVER (PARTITION BY line_no ORDER BY _ingested_at) AS version_no, _ingested_at,
       if(changed_columns IS NULL, 'insert', 'update') AS change_type,
       changed_columns, old_final_amount, final_amount AS new_final_amount
FROM compared
WHERE changed_columns IS DISTINCT FROM ''
