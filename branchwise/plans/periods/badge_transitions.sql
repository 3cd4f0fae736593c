WITH compared AS (
    SELECT *
    FROM campaign_steps
    WHERE campaign IN (SELECT campaign FROM current_accounts)
      AND previous_campaign IN (SELECT campaign FROM current_accounts)
), earlier AS (
    SELECT s.campaign, a.id, a.badge_title, true AS present
    FROM compared s JOIN current_accounts a ON a.campaign = s.previous_campaign
), later AS (
    SELECT s.campaign, a.id, a.badge_title, true AS present
    FROM compared s JOIN current_accounts a ON a.campaign = s.campaign
)
SELECT campaign,
       CASE WHEN e.present AND l.present THEN 'stayed' WHEN l.present THEN 'joined' ELSE 'left' END
           AS movement,
       e.badge_title AS from_badge, l.badge_title AS to_badge, count(*) AS account_count
FROM earlier e
FULL JOIN later l USING (campaign, id)
GROUP BY ALL
