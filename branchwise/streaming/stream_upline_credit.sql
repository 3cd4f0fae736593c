SELECT campaign, member_id AS id, count(*) FILTER (distance = 0) AS own_orders,
       coalesce(sum(qv) FILTER (distance = 0), 0)::DECIMAL(28, 2) AS own_qv,
       count(*) FILTER (distance > 0) AS downline_orders,
       coalesce(sum(qv) FILTER (distance > 0), 0)::DECIMAL(28, 2) AS downline_qv
FROM order_owners
JOIN chain_members USING (campaign, id)
WHERE distance < 4
GROUP BY campaign, member_id
