WITH members AS (
    SELECT r.request_id, a.id, other.campaign AS other_campaign, c.distance + 1 AS level,
           a.sponsor_id, c.campaign = r.campaign AS is_here, c.campaign = other.campaign AS is_other
    FROM report_requests r
    JOIN campaigns own ON own.campaign = r.campaign
    JOIN campaigns other ON other.campaign_id = own.campaign_id + r.campaign_diff
    JOIN chain_members c ON c.member_id = r.start_id
    JOIN current_accounts a ON a.campaign = c.campaign AND a.id = c.id
    WHERE r.max_level IS NULL OR c.distance < r.max_level
)
SELECT request_id, id, other_campaign,
       CASE WHEN o.level IS NULL THEN 'only_here'
            WHEN h.level IS NULL THEN 'only_other'
            ELSE 'moved' END AS difference,
       h.level, o.level AS other_level
FROM (SELECT * FROM members WHERE is_here) h
FULL JOIN (SELECT * FROM members WHERE is_other) o USING (request_id, id, other_campaign)
WHERE h.level IS DISTINCT FROM o.level OR h.sponsor_id IS DISTINCT FROM o.sponsor_id
