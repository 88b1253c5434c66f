SELECT * FROM overpaid
