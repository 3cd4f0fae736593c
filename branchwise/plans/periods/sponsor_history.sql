WITH placed AS (
    SELECT id, sponsor_id, campaign, campaign_id,
           campaign_id - row_number() OVER (PARTITION BY id, sponsor_id ORDER BY campaign_id) AS run
    FROM current_accounts
    JOIN campaigns USING (campaign)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY min(campaign_id)))::INT AS spell_number,
       sponsor_id, min_by(campaign, campaign_id) AS from_campaign,
       max_by(campaign, campaign_id) AS to_campaign, count(*)::INT AS campaign_count,
       max(campaign_id) = (SELECT max(campaign_id) FROM placed) AS is_current
FROM placed
GROUP BY id, sponsor_id, run
