SELECT product_key, product AS product_name, product_aisle AS aisle, avg_unit_price FROM products
