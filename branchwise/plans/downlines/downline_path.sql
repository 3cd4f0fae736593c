SELECT campaign, root_id, id, level, lineage_ids FROM chosen_downlines
