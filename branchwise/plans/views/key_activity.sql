-- The orders of each sales key in each known campaign.
SELECT account_key, campaign, campaign_id, count(*) AS order_count,
       count(*) FILTER (qv < 0) AS return_count, coalesce(sum(qv), 0)::DECIMAL(28, 2) AS qv,
       min(ordered_at) AS first_ordered_at, max(ordered_at) AS last_ordered_at
FROM unique_orders
JOIN campaigns USING (campaign)
WHERE account_key IS NOT NULL
GROUP BY account_key, campaign, campaign_id
