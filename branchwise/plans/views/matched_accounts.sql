-- Each account beside its own row of the previous campaign.
SELECT a.campaign, a.id, s.previous_campaign AS other_campaign, o.id IS NOT NULL AS matched,
       a.sponsor_id, o.sponsor_id AS other_sponsor_id, a.status, o.status AS other_status,
       a.qv, o.qv AS other_qv, (a.qv::DECIMAL(19, 2) - o.qv)::DECIMAL(19, 2) AS qv_change
FROM current_accounts a
LEFT JOIN campaign_steps s ON s.campaign = a.campaign
LEFT JOIN current_accounts o ON o.campaign = s.previous_campaign AND o.id = a.id
