SELECT * FROM corrected_accounts
