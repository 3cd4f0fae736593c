SELECT campaign, root_id, id, level, nom FROM chosen_downlines
