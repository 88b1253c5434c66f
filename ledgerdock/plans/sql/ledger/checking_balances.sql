SELECT * FROM checking_rows
