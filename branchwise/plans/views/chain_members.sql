-- Each account with itself and every sponsor above it. The path runs from the member down.
SELECT campaign, id, id AS member_id, sponsor_id AS member_sponsor_id, 0 AS distance, [id] AS path
FROM current_accounts
UNION ALL
SELECT c.campaign, c.id, a.id, a.sponsor_id, c.distance + 1, list_prepend(a.id, c.path)
FROM chain_members c
JOIN current_accounts a ON a.campaign = c.campaign AND a.id = c.member_sponsor_id
WHERE NOT list_contains(c.path, a.id)
