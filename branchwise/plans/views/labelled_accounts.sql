-- Accounts with the farthest non-house root above them or, failing that, themselves if a root.
SELECT a.*, t.member_id AS topline_id, t.distance + 1 AS generation, t.path
FROM current_accounts a
LEFT JOIN (
    SELECT *
    FROM chain_members
    WHERE coalesce(member_sponsor_id, 0) <= 500 AND (member_id > 500 OR distance = 0)
    QUALIFY distance = max(distance) OVER (PARTITION BY campaign, id)
) t USING (campaign, id)
