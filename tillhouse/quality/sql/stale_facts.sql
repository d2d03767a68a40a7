SELECT f.transaction_key, f.customer_id, f.store_name, f.transaction_date, f.product_name, f.aisle,
       f.final_amount AS fact_amount, f._ingested_at AS loaded_at,
       s.final_amount AS corrected_amount, s._ingested_at AS corrected_at
FROM facts f
JOIN staged s
  ON (s.customer_id, s.store_name, s.product_name, s.aisle)
         = (f.customer_id, f.store_name, f.product_name, f.aisle)
 AND s.transaction_date IS NOT DISTINCT FROM f.transaction_date
 AND s._ingested_at > f._ingested_at
QUALIFY row_number() OVER (
    PARTITION BY f.transaction_key, f.aisle
    ORDER BY s._ingested_at DESC, s.quantity DESC NULLS LAST, s.unit_price DESC NULLS LAST,
             s.total_amount DESC NULLS LAST, s.discount_amount DESC NULLS LAST,
             s.final_amount DESC NULLS LAST) = 1
