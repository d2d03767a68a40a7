SELECT customer_key, customer_id, loyalty_points FROM customers
