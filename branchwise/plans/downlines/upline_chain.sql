WITH members AS (
    SELECT r.request_id, c.campaign, c.member_id AS id, c.distance, c.path,
           c.distance = max(c.distance) OVER (PARTITION BY r.request_id) AS is_last
    FROM report_requests r
    JOIN chain_members c ON c.campaign = r.campaign AND c.id = r.start_id
)
SELECT request_id, distance, id, account_name, badge_title,
       CASE WHEN NOT is_last THEN NULL
            WHEN sponsor_id IS NULL THEN 'top'
            WHEN list_contains(path, sponsor_id) THEN 'cycle'
            ELSE 'absent' END AS ending
FROM members
JOIN current_accounts USING (campaign, id)
