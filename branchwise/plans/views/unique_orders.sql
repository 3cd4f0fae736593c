-- Each order once.
SELECT DISTINCT * FROM account_orders
