WITH volumes AS (
    SELECT campaign, campaign_id, topline_id, coalesce(sum(qv), 0)::DECIMAL(28, 2) AS qv
    FROM labelled_accounts
    LEFT JOIN campaigns USING (campaign)
    WHERE topline_id IS NOT NULL
    GROUP BY campaign, campaign_id, topline_id
)
SELECT v.campaign, v.topline_id, v.qv,
       rank() OVER (PARTITION BY v.campaign ORDER BY v.qv DESC) AS qv_rank,
       p.qv AS previous_qv, y.qv AS year_ago_qv,
       CASE WHEN p.qv > 0 THEN (v.qv - p.qv)::DOUBLE / p.qv::DOUBLE END AS growth
FROM volumes v
LEFT JOIN volumes p ON p.topline_id = v.topline_id AND p.campaign_id = v.campaign_id - 1
LEFT JOIN volumes y ON y.topline_id = v.topline_id AND y.campaign_id = v.campaign_id - 26
