WITH listed AS (
    SELECT campaign, id, member_id AS head_id, distance + 1 AS level,
           row_number() OVER (PARTITION BY campaign ORDER BY path) AS position
    FROM chain_ends
    WHERE NOT cyclic
), extents AS (
    SELECT campaign, member_id AS id, max(position) AS last_position
    FROM chain_members
    JOIN listed USING (campaign, id)
    GROUP BY campaign, member_id
)
SELECT * FROM listed JOIN extents USING (campaign, id)
