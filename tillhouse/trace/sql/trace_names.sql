SELECT column_name, "before", title AS "after", count(*) AS row_count
FROM (SELECT * FROM grocery_transactions
      UNPIVOT INCLUDE NULLS ("before" FOR column_name IN (store_name, product_name, aisle)))
LEFT JOIN titles ON spelling = "before"
GROUP BY ALL
