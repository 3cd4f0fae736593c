SELECT d.campaign, d.root_id, d.id,
       dense_rank() OVER (PARTITION BY d.campaign ORDER BY r.sponsor_id NULLS LAST, r.id)
           AS start_rank,
       row_number() OVER (PARTITION BY d.campaign, d.root_id ORDER BY d.path) AS position,
       d.level, d.nom
FROM chosen_downlines d
JOIN current_accounts r ON r.campaign = d.campaign AND r.id = d.root_id
WHERE d.campaign BETWEEN 201819 AND 201907 AND d.level <= 4
