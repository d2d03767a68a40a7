SELECT DISTINCT store_key, store AS store_name FROM keyed WHERE store IS NOT NULL
