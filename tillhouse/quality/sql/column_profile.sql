WITH texts AS (
    SELECT *, 1 AS row_mark
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_grocery_transactions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT column_name, cell, row_mark, column_type = 'VARCHAR' AS is_text,
           -- Adding zero turns a negative zero, whose text differs, into a plain one.
           CASE WHEN column_type = 'DOUBLE' OR column_name = 'loyalty_points'
                THEN try_cast(cell AS DOUBLE) + 0 END AS number,
           CASE WHEN column_type IN ('DATE', 'TIMESTAMP')
                THEN try_cast(cell AS TIMESTAMP) END AS moment
    FROM (DESCRIBE raw_grocery_transactions) LEFT JOIN texts USING (column_name)
)
SELECT column_name, count(row_mark) AS row_count, count(row_mark) - count(cell) AS null_count,
       count(DISTINCT coalesce(number::VARCHAR, cell)) AS distinct_count,
       CASE WHEN is_text THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE WHEN is_text THEN max(length(cell)) END AS max_length,
       min(number) AS min_number, max(number) AS max_number,
       min(moment) AS min_time, max(moment) AS max_time
FROM cells
GROUP BY column_name, is_text
