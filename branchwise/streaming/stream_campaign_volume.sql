SELECT campaign, account_key, order_count, return_count, qv, last_ordered_at FROM key_activity
