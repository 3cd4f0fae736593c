SELECT e.campaign, e.id, a.sponsor_id, list_min(e.path) AS cycle_id, e.distance + 1 AS cycle_length,
       (
           SELECT count(*) FROM chain_ends b
           WHERE b.campaign = e.campaign AND b.member_sponsor_id = e.id AND b.id <> e.id
       ) AS accounts_below
FROM chain_ends e
JOIN current_accounts a ON a.campaign = e.campaign AND a.id = e.id
WHERE e.member_sponsor_id = e.id
