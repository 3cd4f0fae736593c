SELECT campaign, id,
       CASE WHEN old.id IS NULL THEN 'added'
            WHEN new.id IS NULL THEN 'removed'
            ELSE 'relabelled' END AS effect,
       old.topline_id AS old_topline_id, old.generation AS old_generation,
       new.topline_id AS new_topline_id, new.generation AS new_generation
FROM labelled_accounts old
FULL JOIN corrected_labels new USING (campaign, id)
WHERE old.id IS NULL OR new.id IS NULL
   OR old.topline_id IS DISTINCT FROM new.topline_id
   OR old.generation IS DISTINCT FROM new.generation
