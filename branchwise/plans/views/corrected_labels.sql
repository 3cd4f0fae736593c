-- Toplines and generations after all changes, found by walking down from every root.
WITH RECURSIVE reached AS (
    SELECT campaign, id, id AS topline_id, 1 AS generation
    FROM corrected_accounts
    WHERE coalesce(sponsor_id, 0) <= 500
    UNION ALL
    SELECT a.campaign, a.id, r.topline_id, r.generation + 1
    FROM reached r
    JOIN corrected_accounts a ON a.campaign = r.campaign AND a.sponsor_id = r.id
    WHERE r.topline_id > 500 AND a.id <> r.topline_id
)
SELECT campaign, id, sponsor_id, max_by(topline_id, generation) AS topline_id,
       max(generation) AS generation
FROM corrected_accounts
LEFT JOIN reached USING (campaign, id)
GROUP BY campaign, id, sponsor_id
