-- The roster after the last change to each account.
WITH winners AS (
    SELECT *
    FROM account_changes
    WHERE campaign IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY campaign, id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT a.*, 'kept' AS action, NULL::BIGINT AS change_id
FROM current_accounts a
ANTI JOIN winners USING (campaign, id)
UNION ALL
SELECT w.campaign, w.id, w.sponsor_id, w.account_key, w.account_name, w.badge_title, w.status, w.qv,
       CASE WHEN a.id IS NULL THEN 'inserted' ELSE 'updated' END, w.change_id
FROM winners w
LEFT JOIN current_accounts a ON a.campaign = w.campaign AND a.id = w.id
WHERE w.op <> 'D'
