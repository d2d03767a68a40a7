SELECT column_name, "before", amount AS "after", count(*) AS row_count
FROM text_cells
WHERE column_name IN ('unit_price', 'total_amount', 'discount_amount', 'final_amount')
GROUP BY ALL
