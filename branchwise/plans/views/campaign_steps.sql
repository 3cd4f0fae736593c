-- Each campaign with the one before it, if there is one.
SELECT later.campaign, earlier.campaign AS previous_campaign
FROM campaigns later
JOIN campaigns earlier ON earlier.campaign_id = later.campaign_id - 1
