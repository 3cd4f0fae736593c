SELECT d.campaign, d.id, d.account_key, d.nom, d.qv, d.sponsor_id, p.account_name AS sponsor_name,
       r.account_name AS root_sponsor_name, d.root_id AS topline_calculated, d.lineage_ids,
       d.level AS niveau, s.qv_dtc
FROM chosen_downlines d
JOIN current_accounts r ON r.campaign = d.campaign AND r.id = d.root_id
LEFT JOIN current_accounts p ON p.campaign = d.campaign AND p.id = d.parent_id
JOIN campaign_sales s ON s.account_key = d.account_key AND s.yyyycc = d.campaign
WHERE d.campaign BETWEEN 201819 AND 201907 AND d.level <= 4
