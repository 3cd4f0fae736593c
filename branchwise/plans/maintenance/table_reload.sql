SELECT * FROM current_accounts
