SELECT column_name, "before", round("before", 2) AS "after", count(*) AS row_count
FROM staged
UNPIVOT INCLUDE NULLS (
    "before" FOR column_name IN (unit_price, total_amount, discount_amount, final_amount))
GROUP BY ALL
