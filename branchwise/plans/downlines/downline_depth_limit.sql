SELECT r.request_id, a.id, c.distance + 1 AS level, a.sponsor_id, a.qv
FROM report_requests r
JOIN chain_members c ON c.campaign = r.campaign AND c.member_id = r.start_id
JOIN current_accounts a ON a.campaign = c.campaign AND a.id = c.id
WHERE r.max_level IS NULL OR c.distance < r.max_level
