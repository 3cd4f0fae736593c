SELECT d.campaign, d.root_id, d.id, d.level, d.badge_title, d.status, d.qv,
       p.badge_title AS parent_badge_title, p.status AS parent_status, p.qv AS parent_qv
FROM chosen_downlines d
LEFT JOIN current_accounts p ON p.campaign = d.campaign AND p.id = d.parent_id
