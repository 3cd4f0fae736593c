SELECT account_key, order_id, ordered_at, campaign, channel, qv
FROM account_orders
WHERE account_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_key ORDER BY ordered_at, order_id) = 1
