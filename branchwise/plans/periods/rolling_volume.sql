WITH placed AS (SELECT * FROM sales_totals JOIN campaigns USING (campaign))
SELECT a.account_key, a.campaign, a.qv_dtc::DECIMAL(28, 2) AS qv_dtc,
       (sum(b.qv_dtc) FILTER (a.campaign_id - b.campaign_id BETWEEN 0 AND 2))::DECIMAL(28, 2)
           AS last_three_qv_dtc,
       (sum(b.qv_dtc) FILTER (b.campaign BETWEEN a.campaign // 100 * 100 AND a.campaign))
           ::DECIMAL(28, 2) AS year_to_date_qv_dtc
FROM placed a
JOIN placed b ON b.account_key = a.account_key
GROUP BY a.account_key, a.campaign, a.qv_dtc
