SELECT d.campaign, d.root_id, d.id, d.level, r.account_key AS root_account_key,
       r.badge_title AS root_badge_title, r.status AS root_status
FROM chosen_downlines d
JOIN current_accounts r ON r.campaign = d.campaign AND r.id = d.root_id
