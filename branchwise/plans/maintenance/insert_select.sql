SELECT campaign, id, sponsor_id, badge_title, 'working' AS origin FROM current_accounts
UNION ALL
SELECT campaign, id, sponsor_id, NULL, 'official'
FROM current_official
ANTI JOIN current_accounts USING (campaign, id)
