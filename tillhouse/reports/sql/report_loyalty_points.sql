SELECT product AS product_name, product_aisle, count(*) AS total_transactions,
       sum(loyalty_points)::BIGINT AS total_loyalty_pts
FROM facts
GROUP BY product, product_aisle
