SELECT customer_id, store AS store_name, transaction_date, product AS product_name,
       product_aisle AS aisle, count(*) AS fact_count, round(sum(final_amount), 2) AS net_amount,
       round(sum(final_amount) - first(
           final_amount
           ORDER BY _ingested_at DESC, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                    total_amount DESC NULLS LAST, discount_amount DESC NULLS LAST,
                    final_amount DESC), 2) AS surplus_amount
FROM facts
GROUP BY customer_id, store, transaction_date, product, product_aisle
HAVING count(*) > 1
