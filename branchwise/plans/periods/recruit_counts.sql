WITH placed AS (
    SELECT * FROM current_accounts JOIN campaigns USING (campaign)
), firsts AS (
    SELECT * FROM placed QUALIFY campaign = min(campaign) OVER (PARTITION BY id)
)
SELECT f.campaign, f.sponsor_id, count(*) AS recruits,
       coalesce(sum(f.qv), 0)::DECIMAL(28, 2) AS first_qv,
       CASE WHEN f.campaign_id + 3 IN (SELECT campaign_id FROM placed) THEN count(later.id) END
           AS retained,
       (sum(count(*)) OVER (PARTITION BY f.sponsor_id ORDER BY f.campaign))::BIGINT
           AS recruits_to_date
FROM firsts f
LEFT JOIN placed later ON later.id = f.id AND later.campaign_id = f.campaign_id + 3
WHERE f.campaign > (SELECT min(campaign) FROM placed)
GROUP BY f.campaign, f.campaign_id, f.sponsor_id
