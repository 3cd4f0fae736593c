SELECT 'topline_assign' AS output_name, count(*) AS row_count, count(DISTINCT id) AS account_count,
       coalesce(sum(generation), 0)::BIGINT AS level_sum
FROM labelled_accounts
WHERE campaign = 201907
UNION ALL
SELECT 'topline_members', count(*), count(DISTINCT id), coalesce(sum(distance + 1), 0)::BIGINT
FROM chain_members
WHERE campaign = 201907 AND member_id > 500 AND coalesce(member_sponsor_id, 0) <= 500
UNION ALL
SELECT 'generation_assign', count(*), count(DISTINCT id), coalesce(sum(generation), 0)::BIGINT
FROM current_official
LEFT JOIN official_generations USING (campaign, id)
WHERE campaign = 201907
UNION ALL
SELECT 'generation_members', count(*), count(DISTINCT id), coalesce(sum(generation), 0)::BIGINT
FROM official_generations
WHERE campaign = 201907
UNION ALL
SELECT 'hierarchical_sales', count(*), count(DISTINCT id), coalesce(sum(level), 0)::BIGINT
FROM chosen_downlines d
JOIN campaign_sales s ON s.account_key = d.account_key AND s.yyyycc = d.campaign
WHERE campaign = 201907 AND level <= 4
UNION ALL
SELECT 'campaign_inactives', count(*), count(DISTINCT a.account_key), NULL
FROM key_activity a
JOIN campaign_steps s ON s.previous_campaign = a.campaign
ANTI JOIN key_activity b ON b.account_key = a.account_key AND b.campaign = s.campaign
WHERE s.campaign = 201907
UNION ALL
SELECT 'campaign_newcomers', count(*), count(DISTINCT account_key), NULL
FROM (SELECT account_key FROM key_activity GROUP BY account_key HAVING min(campaign) = 201907)
