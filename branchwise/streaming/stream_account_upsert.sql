SELECT * EXCLUDE (action) FROM corrected_accounts
