SELECT column_name, "before", identifier AS "after", count(*) AS row_count
FROM text_cells
WHERE column_name = 'customer_id'
GROUP BY ALL
