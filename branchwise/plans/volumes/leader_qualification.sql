-- Units are settled from the deepest level upwards, one level in each step of the recursion.
WITH RECURSIVE placed AS (
    SELECT a.campaign, a.id, coalesce(a.qv, 0)::DECIMAL(38, 2) AS qv, e.distance AS depth,
           if(e.member_sponsor_id = a.id, NULL, a.sponsor_id) AS parent_id
    FROM current_accounts a
    JOIN chain_ends e ON e.campaign = a.campaign AND e.id = a.id
),
units AS (
    SELECT campaign, NULL::BIGINT AS id, NULL::BIGINT AS parent_id, max(depth) + 1 AS depth,
           0::BIGINT AS unit_size, 0::DECIMAL(38, 2) AS unit_qv, false AS qualified,
           0::BIGINT AS leader_legs
    FROM placed
    GROUP BY campaign
    UNION ALL
    SELECT p.campaign, p.id, p.parent_id, p.depth,
           1 + coalesce(sum(u.unit_size) FILTER (NOT u.qualified), 0)::BIGINT,
           p.qv + coalesce(sum(u.unit_qv) FILTER (NOT u.qualified), 0) AS total,
           p.id > 500 AND total >= 1000,
           count(*) FILTER (u.qualified OR u.leader_legs > 0)
    FROM placed p
    JOIN (SELECT DISTINCT campaign, depth FROM units) d
      ON d.campaign = p.campaign AND d.depth = p.depth + 1
    LEFT JOIN units u ON u.campaign = p.campaign AND u.parent_id = p.id
    GROUP BY p.campaign, p.id, p.parent_id, p.depth, p.qv
)
SELECT campaign, id, unit_size, unit_qv::DECIMAL(28, 2) AS unit_qv, qualified, leader_legs
FROM units
WHERE id IS NOT NULL
