SELECT s.campaign, a.account_key, s.previous_campaign, a.order_count AS previous_orders,
       a.qv AS previous_qv
FROM key_activity a
JOIN campaign_steps s ON s.previous_campaign = a.campaign
ANTI JOIN key_activity b ON b.account_key = a.account_key AND b.campaign = s.campaign
