SELECT product AS product_name,
       count(*) FILTER (discounted) AS discounted_lines,
       count(*) FILTER (NOT discounted) AS plain_lines,
       avg(quantity) FILTER (discounted) AS discounted_quantity,
       avg(quantity) FILTER (NOT discounted) AS plain_quantity,
       discounted_quantity / plain_quantity AS lift,
       round(coalesce(sum(discount_amount::VARCHAR::DECIMAL(38, 9)) FILTER (discounted), 0), 2)
           AS discount_cost
FROM (SELECT *, coalesce(discount_amount, 0) > 0 AS discounted FROM sales WHERE quantity > 0)
GROUP BY product
