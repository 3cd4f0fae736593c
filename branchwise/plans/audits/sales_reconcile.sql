WITH holders AS (
    SELECT campaign, account_key, count(*) AS holder_count, sum(qv) AS held_qv
    FROM current_accounts
    WHERE account_key IS NOT NULL
    GROUP BY campaign, account_key
)
SELECT campaign, account_key,
       CASE WHEN holder_count IS NULL THEN 'no_account'
            WHEN s.sales_rows IS NULL THEN 'no_sales'
            WHEN holder_count > 1 THEN 'shared_key'
            ELSE 'several_sales' END AS finding,
       coalesce(holder_count, 0) AS account_count, coalesce(s.sales_rows, 0) AS sales_rows,
       coalesce(held_qv, 0)::DECIMAL(28, 2) AS qv, coalesce(s.qv_dtc, 0)::DECIMAL(28, 2) AS qv_dtc
FROM holders
FULL JOIN sales_totals s USING (campaign, account_key)
WHERE holder_count IS DISTINCT FROM 1 OR s.sales_rows IS DISTINCT FROM 1
