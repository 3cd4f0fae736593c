WITH receivers AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.campaign, c.id ORDER BY c.distance) AS place
    FROM chain_members c
    JOIN current_accounts m ON m.campaign = c.campaign AND m.id = c.member_id
    WHERE c.distance > 0 AND m.id > 500 AND m.status IN ('Z2', 'Z3')
)
SELECT campaign, member_id AS id, count(*) AS contributors, sum(qv)::DECIMAL(28, 2) AS base_qv,
       round(sum(qv::DECIMAL(28, 2) * [0.05, 0.03, 0.01][place]), 2)::DECIMAL(28, 2) AS payout
FROM receivers
JOIN current_accounts USING (campaign, id)
WHERE place <= 3 AND qv <> 0
GROUP BY campaign, member_id
