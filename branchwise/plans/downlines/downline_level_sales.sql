SELECT r.request_id, c.distance + 1 AS level, count(*) AS account_count,
       count(s.qv_dtc) AS selling_accounts, coalesce(sum(s.qv_dtc), 0)::DECIMAL(28, 2) AS qv_dtc
FROM report_requests r
JOIN chain_members c ON c.campaign = r.campaign AND c.member_id = r.start_id
JOIN current_accounts a ON a.campaign = c.campaign AND a.id = c.id
LEFT JOIN sales_totals s ON s.campaign = a.campaign AND s.account_key = a.account_key
WHERE r.max_level IS NULL OR c.distance < r.max_level
GROUP BY ALL
