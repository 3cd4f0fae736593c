SELECT k.cohort_campaign, c.campaign, c.campaign_id - k.cohort_id AS periods_since,
       count(*) AS cohort_size, count(a.account_key) AS active_accounts,
       coalesce(sum(a.qv), 0)::DECIMAL(28, 2) AS qv, count(a.account_key) / count(*) AS retention
FROM (
    SELECT account_key, min(campaign) AS cohort_campaign, min_by(campaign_id, campaign) AS cohort_id
    FROM key_activity
    GROUP BY account_key
) k
JOIN campaigns c ON c.campaign >= k.cohort_campaign
LEFT JOIN key_activity a ON a.account_key = k.account_key AND a.campaign = c.campaign
GROUP BY k.cohort_campaign, c.campaign, periods_since
