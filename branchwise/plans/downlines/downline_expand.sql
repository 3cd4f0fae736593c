SELECT d.campaign, d.root_id, d.id, d.level, d.path, d.sponsor_id, p.account_name AS parent_name,
       r.account_name AS root_name, d.qv
FROM chosen_downlines d
JOIN current_accounts r ON r.campaign = d.campaign AND r.id = d.root_id
LEFT JOIN current_accounts p ON p.campaign = d.campaign AND p.id = d.parent_id
