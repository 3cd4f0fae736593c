SELECT campaign, id,
       CASE WHEN o.id IS NULL THEN 'only_working'
            WHEN w.id IS NULL THEN 'only_official'
            ELSE 'sponsor_differs' END AS finding,
       w.sponsor_id AS working_sponsor_id, o.sponsor_id AS official_sponsor_id
FROM current_accounts w
FULL JOIN current_official o USING (campaign, id)
WHERE (w.id IS NULL OR o.id IS NULL OR w.sponsor_id IS DISTINCT FROM o.sponsor_id)
  AND campaign IN (
      SELECT campaign FROM current_accounts INTERSECT SELECT campaign FROM current_official
  )
