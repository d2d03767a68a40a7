SELECT row_number() OVER (ORDER BY transaction_date DESC NULLS LAST, net_revenue DESC,
                                   store_name, product_name, product_aisle) AS row_no, *
FROM summary
