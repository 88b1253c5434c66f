SELECT total_assets, (SELECT count(*) FROM ledger_transactions) AS rows_seen FROM assets
