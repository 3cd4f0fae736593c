SELECT a.campaign, a.topline_id, count(*) AS account_count,
       count(this.campaign) AS active_accounts,
       count(*) FILTER (f.campaign = a.campaign) AS newcomers,
       count(previous.campaign) FILTER (this.campaign IS NULL) AS inactives
FROM labelled_accounts a
JOIN campaigns c ON c.campaign = a.campaign
LEFT JOIN key_activity this ON this.account_key = a.account_key AND this.campaign = a.campaign
LEFT JOIN key_activity previous
    ON previous.account_key = a.account_key AND previous.campaign_id = c.campaign_id - 1
LEFT JOIN (SELECT account_key, min(campaign) AS campaign FROM key_activity GROUP BY account_key) f
    ON f.account_key = a.account_key
GROUP BY a.campaign, a.topline_id
