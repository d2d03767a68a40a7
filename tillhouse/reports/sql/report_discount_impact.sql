SELECT store_name, product_aisle,
       sum(total_revenue) AS total_revenue, sum(total_discount) AS total_discount,
       sum(total_discount)::DOUBLE / nullif(sum(total_revenue), 0)::DOUBLE AS discount_share
FROM summary
GROUP BY store_name, product_aisle
