WITH uses AS (
    SELECT campaign, 'calendar' AS origin FROM campaigns
    UNION ALL SELECT campaign, 'working' FROM accounts
    UNION ALL SELECT campaign, 'official' FROM official_accounts
    UNION ALL SELECT campaign, 'order' FROM account_orders
    UNION ALL SELECT yyyycc, 'sale' FROM campaign_sales
)
SELECT campaign, campaign_id,
       coalesce(campaign IN (SELECT campaign FROM campaign_steps), false) AS has_previous,
       coalesce(campaign IN (SELECT previous_campaign FROM campaign_steps), false) AS has_next,
       count(*) FILTER (origin = 'working') AS account_rows,
       count(*) FILTER (origin = 'official') AS official_rows,
       count(*) FILTER (origin = 'order') AS order_rows,
       count(*) FILTER (origin = 'sale') AS sales_rows
FROM uses
LEFT JOIN campaigns USING (campaign)
GROUP BY campaign, campaign_id
