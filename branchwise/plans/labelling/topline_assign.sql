SELECT * EXCLUDE (path) FROM labelled_accounts
