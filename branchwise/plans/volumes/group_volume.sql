SELECT campaign, member_id AS id, count(*) AS group_size, max(distance) + 1 AS group_depth,
       coalesce(sum(qv), 0)::DECIMAL(28, 2) AS group_qv,
       coalesce(sum(qv_dtc), 0)::DECIMAL(28, 2) AS group_qv_dtc
FROM chain_members
JOIN current_accounts USING (campaign, id)
LEFT JOIN sales_totals USING (campaign, account_key)
GROUP BY campaign, member_id
