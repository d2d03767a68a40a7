SELECT * FROM loyalty_history WHERE valid_to IS NULL
