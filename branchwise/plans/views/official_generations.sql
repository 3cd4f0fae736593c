-- The official accounts that get a generation, found from the top down.
SELECT campaign, id, CASE WHEN id IN (1, 21) THEN 0 ELSE 1 END AS generation
FROM current_official
WHERE id IN (1, 21) OR coalesce(sponsor_id, 0) IN (0, 1, 21)
UNION ALL
SELECT a.campaign, a.id, g.generation + 1
FROM official_generations g
JOIN current_official a ON a.campaign = g.campaign AND a.sponsor_id = g.id
WHERE a.id NOT IN (1, 21) AND a.sponsor_id NOT IN (0, 1, 21)
