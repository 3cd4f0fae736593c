SELECT campaign, root_id, id, level, sponsor_id, status, lineage_ids
FROM chosen_downlines
WHERE campaign BETWEEN 201819 AND 201907 AND level <= 4 AND status IN ('Z2', 'Z3')
