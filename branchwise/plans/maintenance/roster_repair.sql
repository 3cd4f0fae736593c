WITH RECURSIVE passed AS (
    SELECT campaign, id, sponsor_id AS former_sponsor_id, sponsor_id, []::BIGINT[] AS seen
    FROM current_accounts
    UNION ALL
    SELECT p.campaign, p.id, p.former_sponsor_id, e.sponsor_id, list_append(p.seen, p.sponsor_id)
    FROM passed p
    JOIN (
        SELECT *, lead(campaign) OVER (PARTITION BY id ORDER BY campaign) AS back_in
        FROM current_accounts
    ) e ON e.id = p.sponsor_id
    WHERE e.id > 500 AND e.campaign < p.campaign AND coalesce(e.back_in > p.campaign, true)
      AND NOT list_contains(p.seen, p.sponsor_id)
),
links AS (
    SELECT p.campaign, p.id, p.former_sponsor_id,
           CASE WHEN p.sponsor_id > 500 AND s.id IS NULL THEN 'detached'
                WHEN len(p.seen) > 0 THEN 'reattached' ELSE 'kept' END AS action,
           CASE WHEN p.sponsor_id <= 500 OR s.id IS NOT NULL THEN p.sponsor_id END AS sponsor_id
    FROM passed p
    LEFT JOIN current_accounts s ON s.campaign = p.campaign AND s.id = p.sponsor_id
    QUALIFY row_number() OVER (PARTITION BY p.campaign, p.id ORDER BY len(p.seen) DESC) = 1
),
-- Only the smallest id of a cycle comes back to itself through greater ids alone.
walks AS (
    SELECT campaign, id, sponsor_id AS next_id, [id] AS path FROM links
    UNION ALL
    SELECT w.campaign, w.id, l.sponsor_id, list_append(w.path, l.id)
    FROM walks w
    JOIN links l ON l.campaign = w.campaign AND l.id = w.next_id
    WHERE l.id > w.id AND NOT list_contains(w.path, l.id)
)
SELECT l.campaign, l.id, CASE WHEN c.id IS NULL THEN l.sponsor_id END AS sponsor_id,
       l.former_sponsor_id, CASE WHEN c.id IS NULL THEN l.action ELSE 'cycle_cut' END AS action
FROM links l
LEFT JOIN (FROM walks WHERE next_id = id) c ON c.campaign = l.campaign AND c.id = l.id
