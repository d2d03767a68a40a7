WITH gaps AS (
    SELECT store, product, sale_day + 1 AS gap_start,
           lead(sale_day) OVER (PARTITION BY store, product ORDER BY sale_day) - 1 AS gap_end
    FROM (SELECT DISTINCT store, product, sale_day FROM dated_sales)
)
SELECT store AS store_name, product AS product_name, gap_start, gap_end,
       (gap_end - gap_start + 1)::INTEGER AS gap_days, count(*) AS lines_before,
       lines_before * gap_days / 28 AS expected_lines
FROM gaps JOIN dated_sales USING (store, product)
WHERE sale_day BETWEEN gap_start - 28 AND gap_start - 1
GROUP BY store, product, gap_start, gap_end
HAVING gap_days >= 3 AND expected_lines >= 3
