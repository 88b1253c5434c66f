"""Models trained on the ledger and on past deliveries."""
