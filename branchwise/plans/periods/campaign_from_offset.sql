SELECT s.*, own.campaign_id, other.campaign AS offset_campaign
FROM campaign_sales s
LEFT JOIN campaigns own ON own.campaign = s.yyyycc
LEFT JOIN campaigns other ON other.campaign_id = own.campaign_id - 26
