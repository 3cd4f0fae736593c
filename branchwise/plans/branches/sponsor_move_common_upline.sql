WITH moves AS (
    SELECT s.campaign, s.previous_campaign, l.id, e.sponsor_id AS old_sponsor_id,
           l.sponsor_id AS new_sponsor_id
    FROM campaign_steps s
    JOIN current_accounts l ON l.campaign = s.campaign
    JOIN current_accounts e ON e.campaign = s.previous_campaign AND e.id = l.id
    WHERE e.sponsor_id <> l.sponsor_id
), meetings AS (
    SELECT m.campaign, m.id, o.member_id AS common_id, o.distance AS old_distance,
           n.distance AS new_distance
    FROM moves m
    JOIN chain_members o ON o.campaign = m.previous_campaign AND o.id = m.old_sponsor_id
    JOIN chain_members n ON n.campaign = m.previous_campaign AND n.id = m.new_sponsor_id
    WHERE n.member_id = o.member_id
    QUALIFY o.distance = min(o.distance) OVER (PARTITION BY m.campaign, m.id)
)
SELECT campaign, id, old_sponsor_id, new_sponsor_id, common_id, old_distance, new_distance
FROM moves
LEFT JOIN meetings USING (campaign, id)
