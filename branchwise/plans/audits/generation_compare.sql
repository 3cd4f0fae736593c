SELECT campaign, w.generation, g.generation AS official_generation, count(*) AS account_count
FROM labelled_accounts w
JOIN current_official USING (campaign, id)
LEFT JOIN official_generations g USING (campaign, id)
GROUP BY ALL
