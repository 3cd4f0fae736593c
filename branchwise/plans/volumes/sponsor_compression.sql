WITH qualified AS (
    SELECT c.*
    FROM chain_members c
    JOIN current_accounts m ON m.campaign = c.campaign AND m.id = c.member_id
    WHERE c.distance > 0 AND m.status IN ('Z2', 'Z3')
)
SELECT campaign, id, sponsor_id, min_by(member_id, q.distance) AS compressed_sponsor_id,
       min(q.distance) AS distance, count(member_id)::INT AS qualified_above
FROM current_accounts
LEFT JOIN qualified q USING (campaign, id)
GROUP BY campaign, id, sponsor_id
