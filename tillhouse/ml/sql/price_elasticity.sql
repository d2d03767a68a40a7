SELECT product AS product_name, count(*) AS line_count,
       regr_slope(ln(quantity), ln(unit_price)) AS elasticity,
       regr_intercept(ln(quantity), ln(unit_price)) AS intercept,
       pow(corr(ln(quantity), ln(unit_price)), 2) AS r_squared
FROM sales
WHERE quantity > 0 AND unit_price > 0
GROUP BY product
HAVING count(*) >= 20 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1
