SELECT campaign, id, sponsor_id, badge_title, member_id AS topline_id, distance + 1 AS generation
FROM chain_members
JOIN current_accounts USING (campaign, id)
WHERE member_id > 500 AND coalesce(member_sponsor_id, 0) <= 500
