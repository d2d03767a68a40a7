SELECT column_name, spelling, title AS standard_name, count(*) AS row_count,
       count(*) OVER (PARTITION BY column_name, title) AS spelling_count
FROM (SELECT * FROM raw_grocery_transactions
      UNPIVOT (spelling FOR column_name IN (store_name, product_name, aisle)))
JOIN titles USING (spelling)
GROUP BY column_name, spelling, title
