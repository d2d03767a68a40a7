WITH sides AS (
    SELECT log, {customer_id: customer_id, store_name: store_name,
                 transaction_date: transaction_date, product_name: product_name,
                 aisle: aisle} AS line,
           {quantity: quantity, unit_price: unit_price, total_amount: total_amount,
            discount_amount: discount_amount, final_amount: final_amount,
            loyalty_points: loyalty_points} AS measures
    FROM logs
    QUALIFY row_number() OVER (
        PARTITION BY log, customer_id, store_name, transaction_date, product_name, aisle
        ORDER BY _ingested_at DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                 total_amount DESC NULLS LAST, discount_amount DESC NULLS LAST,
                 final_amount DESC NULLS LAST, loyalty_points DESC NULLS LAST) = 1
)
SELECT unnest(coalesce(b.line, t.line)), unnest(coalesce(b.measures, t.measures)),
       CASE WHEN t.log IS NULL THEN 'inserted'
            WHEN b.log IS NULL THEN 'kept'
            WHEN b.measures IS DISTINCT FROM t.measures THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM (SELECT * FROM sides WHERE log = 'stored') t
FULL JOIN (SELECT * FROM sides WHERE log = 'extract') b ON b.line IS NOT DISTINCT FROM t.line
