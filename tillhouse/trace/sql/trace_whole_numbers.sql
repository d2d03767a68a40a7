SELECT column_name, "before", whole AS "after", count(*) AS row_count
FROM text_cells
WHERE column_name IN ('quantity', 'loyalty_points')
GROUP BY ALL
