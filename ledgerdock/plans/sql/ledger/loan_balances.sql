SELECT * FROM loan_rows
