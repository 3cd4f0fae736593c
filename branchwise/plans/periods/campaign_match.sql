SELECT * FROM matched_accounts
