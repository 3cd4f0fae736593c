WITH run_ends AS (
    SELECT a.*
    FROM key_activity a
    ANTI JOIN key_activity b ON b.account_key = a.account_key AND b.campaign_id = a.campaign_id + 1
)
SELECT a.account_key, a.campaign, max_by(old.campaign, old.campaign_id) AS last_active_campaign,
       a.campaign_id - max(old.campaign_id) - 1 AS periods_away,
       (min(new.campaign_id) - a.campaign_id + 1)::INT AS streak_length
FROM key_activity a
JOIN campaign_steps s ON s.campaign = a.campaign
JOIN key_activity old ON old.account_key = a.account_key AND old.campaign_id < a.campaign_id
JOIN run_ends new ON new.account_key = a.account_key AND new.campaign_id >= a.campaign_id
GROUP BY a.account_key, a.campaign, a.campaign_id
HAVING periods_away > 0
