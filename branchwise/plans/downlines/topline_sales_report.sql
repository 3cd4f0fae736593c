SELECT campaign, topline_id, id, generation AS niveau,
       repeat('  ', generation) || coalesce(account_name, '') AS nom,
       '/' || array_to_string(path, '/') AS lineage_ids, qv, qv_dtc
FROM labelled_accounts a
JOIN campaign_sales s ON s.account_key = a.account_key AND s.yyyycc = a.campaign
WHERE campaign BETWEEN 201819 AND 201907 AND topline_id IS NOT NULL
