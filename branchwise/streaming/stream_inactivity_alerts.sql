SELECT account_key, ordered_at AS last_ordered_at, ordered_at + INTERVAL 672 HOUR AS alert_at,
       lead(ordered_at) OVER (PARTITION BY account_key ORDER BY ordered_at) AS resumed_at
FROM (SELECT DISTINCT account_key, ordered_at FROM account_orders WHERE account_key IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(ordered_at) FROM account_orders)) > alert_at
