SELECT * FROM overdrawn
