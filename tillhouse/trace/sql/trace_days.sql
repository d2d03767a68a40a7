SELECT column_name, "before", instant::DATE AS "after", count(*) AS row_count
FROM text_cells
WHERE column_name = 'transaction_date'
GROUP BY ALL
