SELECT s.*, c.campaign_id FROM campaign_sales s LEFT JOIN campaigns c ON c.campaign = s.yyyycc
