SELECT account_key, campaign, first_ordered_at, order_count, qv
FROM key_activity
QUALIFY campaign = min(campaign) OVER (PARTITION BY account_key)
