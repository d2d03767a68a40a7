SELECT * FROM raw_grocery_transactions
UNION ALL
SELECT *, TIMESTAMP '2025-03-24 02:00:00', 'postgres_table:grocery_transactions', DATE '2025-03-24'
FROM grocery_transactions
