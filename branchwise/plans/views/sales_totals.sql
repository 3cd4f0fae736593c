-- The direct sales of each key in each campaign.
SELECT account_key, yyyycc AS campaign, count(*) AS sales_rows, coalesce(sum(qv_dtc), 0) AS qv_dtc
FROM campaign_sales
WHERE account_key IS NOT NULL AND yyyycc IS NOT NULL
GROUP BY account_key, yyyycc
