-- Each order with the smallest id that holds its key in its campaign, if any does.
SELECT o.*, h.id
FROM unique_orders o
LEFT JOIN (
    SELECT campaign, account_key, min(id) AS id FROM current_accounts GROUP BY campaign, account_key
) h USING (campaign, account_key)
