SELECT r.request_id, r.campaign, r.campaign_diff, own.campaign_id AS origin_id,
       other.campaign AS shifted_campaign
FROM report_requests r
LEFT JOIN campaigns own ON own.campaign = r.campaign
LEFT JOIN campaigns other ON other.campaign_id = own.campaign_id + r.campaign_diff
