WITH legs AS (
    SELECT campaign, member_id, path[2] AS head_id, count(*) AS size, coalesce(sum(qv), 0) AS volume
    FROM chain_members
    JOIN current_accounts USING (campaign, id)
    WHERE distance > 0
    GROUP BY ALL
)
SELECT campaign, member_id AS id, count(*) OVER sponsor AS leg_count, head_id AS best_leg_id,
       size AS best_leg_size, volume::DECIMAL(28, 2) AS best_leg_qv,
       (sum(volume) OVER sponsor - volume)::DECIMAL(28, 2) AS other_legs_qv,
       CASE WHEN sum(volume) OVER sponsor > 0
            THEN volume::DOUBLE / (sum(volume) OVER sponsor)::DOUBLE END AS best_leg_share
FROM legs
WINDOW sponsor AS (PARTITION BY campaign, member_id)
QUALIFY row_number() OVER (PARTITION BY campaign, member_id ORDER BY volume DESC, head_id) = 1
