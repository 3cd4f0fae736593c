SELECT s.campaign, e.topline_id AS from_topline_id, l.topline_id AS to_topline_id,
       count(*) AS account_count,
       count(*) FILTER (e.sponsor_id IS DISTINCT FROM l.sponsor_id) AS own_moves,
       coalesce(sum(l.qv), 0)::DECIMAL(28, 2) AS qv
FROM campaign_steps s
JOIN labelled_accounts l ON l.campaign = s.campaign
JOIN labelled_accounts e ON e.campaign = s.previous_campaign AND e.id = l.id
WHERE e.topline_id IS DISTINCT FROM l.topline_id
GROUP BY ALL
