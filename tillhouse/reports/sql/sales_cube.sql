SELECT store AS store_name, product_aisle AS aisle, month_start, count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count, round(sum(amount), 2) AS net_revenue
FROM (SELECT *, date_trunc('month', sale_day)::DATE AS month_start FROM dated_sales)
GROUP BY CUBE (store, product_aisle, month_start)
HAVING count(*) > 0
