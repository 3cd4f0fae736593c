SELECT campaign, topline_id, count(*) AS account_count, count(sales_rows) AS selling_accounts,
       max(generation) AS max_generation, coalesce(sum(qv), 0)::DECIMAL(28, 2) AS qv,
       coalesce(sum(qv_dtc), 0)::DECIMAL(28, 2) AS qv_dtc
FROM labelled_accounts
LEFT JOIN sales_totals USING (campaign, account_key)
GROUP BY campaign, topline_id
