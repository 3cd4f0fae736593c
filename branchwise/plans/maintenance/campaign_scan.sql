SELECT * FROM accounts WHERE campaign BETWEEN 201819 AND 201907
