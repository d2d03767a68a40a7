SELECT * FROM loyalty_history
