SELECT CASE grouping(campaign, generation, badge_title)
            WHEN 0 THEN 'badge' WHEN 1 THEN 'generation' WHEN 3 THEN 'campaign' ELSE 'total'
       END AS grain,
       campaign, generation, badge_title, count(*) AS account_count,
       coalesce(sum(qv), 0)::DECIMAL(28, 2) AS qv
FROM labelled_accounts
GROUP BY ROLLUP (campaign, generation, badge_title)
HAVING count(*) > 0
