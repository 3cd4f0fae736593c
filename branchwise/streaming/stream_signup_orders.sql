SELECT s.change_id, s.id, s.account_key, count(o.order_id) AS order_count,
       coalesce(sum(o.qv), 0)::DECIMAL(28, 2) AS qv, min(o.ordered_at) AS first_ordered_at
FROM (SELECT DISTINCT * FROM account_changes WHERE op = 'I') s
LEFT JOIN unique_orders o
    ON o.account_key = s.account_key
   AND o.ordered_at >= s.changed_at AND o.ordered_at < s.changed_at + INTERVAL 336 HOUR
GROUP BY s.change_id, s.id, s.account_key
