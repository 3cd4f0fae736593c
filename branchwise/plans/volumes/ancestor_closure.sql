SELECT campaign, member_id AS ancestor_id, id, distance FROM chain_members
