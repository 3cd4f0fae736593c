SELECT c.change_id, c.campaign, c.id, c.sponsor_id,
       CASE WHEN c.campaign IS NULL OR c.id IS NULL THEN 'no_key'
            WHEN a.id IS NOT NULL AND a.sponsor_id IS NOT DISTINCT FROM c.sponsor_id
                THEN 'same_sponsor'
            WHEN c.sponsor_id = c.id THEN 'self'
            WHEN EXISTS (
                SELECT 1 FROM chain_members m
                WHERE m.campaign = c.campaign AND m.id = c.sponsor_id AND m.member_sponsor_id = c.id
            ) THEN 'cycle'
            WHEN c.sponsor_id > 500 AND s.id IS NULL THEN 'unknown_sponsor'
            ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT * FROM account_changes WHERE op <> 'D') c
LEFT JOIN current_accounts a ON a.campaign = c.campaign AND a.id = c.id
LEFT JOIN current_accounts s ON s.campaign = c.campaign AND s.id = c.sponsor_id
