SELECT o.order_id, o.campaign AS booked_campaign, dated.campaign AS dated_campaign,
       booked.campaign_id - dated.campaign_id AS periods_apart
FROM unique_orders o
LEFT JOIN campaigns booked ON booked.campaign = o.campaign
LEFT JOIN campaigns dated
    ON make_timestamp(epoch_us(o.ordered_at))::DATE BETWEEN dated.starts_on AND dated.ends_on
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY dated.campaign_id) = 1
