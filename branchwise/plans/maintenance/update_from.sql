SELECT w.campaign, w.id, if(o.id IS NULL, w.sponsor_id, o.sponsor_id) AS sponsor_id,
       w.sponsor_id AS former_sponsor_id, o.id IS NOT NULL AS matched, w.account_key, w.qv
FROM current_accounts w
LEFT JOIN current_official o ON o.campaign = w.campaign AND o.id = w.id
