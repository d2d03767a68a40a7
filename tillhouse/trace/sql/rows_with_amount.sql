SELECT * FROM staged WHERE final_amount >= 0
