WITH leaders AS (
    SELECT c.campaign, c.id, c.member_id, m.badge_title,
           row_number() OVER upwards AS place, lead(c.member_id) OVER upwards AS next_leader_id
    FROM chain_members c
    JOIN current_accounts m ON m.campaign = c.campaign AND m.id = c.member_id
    WHERE m.badge_title IS NOT NULL
    WINDOW upwards AS (PARTITION BY c.campaign, c.id ORDER BY c.distance)
)
SELECT l.campaign, l.member_id AS id, l.badge_title,
       max(l.next_leader_id) FILTER (l.id = l.member_id) AS parent_leader_id,
       count(*) AS unit_size, coalesce(sum(a.qv), 0)::DECIMAL(28, 2) AS unit_qv
FROM leaders l
JOIN current_accounts a ON a.campaign = l.campaign AND a.id = l.id
WHERE l.place = 1
GROUP BY l.campaign, l.member_id, l.badge_title
