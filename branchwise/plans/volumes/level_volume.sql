SELECT campaign, member_id AS id,
       coalesce(sum(qv) FILTER (distance = 0), 0)::DECIMAL(18, 2) AS own_qv,
       count(*) FILTER (distance = 1) AS accounts_2,
       count(*) FILTER (distance = 2) AS accounts_3,
       count(*) FILTER (distance = 3) AS accounts_4,
       coalesce(sum(qv) FILTER (distance = 1), 0)::DECIMAL(28, 2) AS qv_2,
       coalesce(sum(qv) FILTER (distance = 2), 0)::DECIMAL(28, 2) AS qv_3,
       coalesce(sum(qv) FILTER (distance = 3), 0)::DECIMAL(28, 2) AS qv_4
FROM chain_members
JOIN current_accounts USING (campaign, id)
GROUP BY campaign, member_id
HAVING count(*) > 1
