-- Every member of the downline of every requested start, in every campaign.
SELECT a.*, c.member_id AS root_id, c.distance + 1 AS level, c.path,
       CASE WHEN c.distance > 0 THEN a.sponsor_id END AS parent_id,
       repeat('  ', c.distance + 1) || coalesce(a.account_name, '') AS nom,
       '/' || array_to_string(c.path, '/') AS lineage_ids
FROM chain_members c
JOIN current_accounts a USING (campaign, id)
WHERE c.member_id IN (SELECT start_id FROM report_requests)
