-- The last member of each account's chain.
SELECT *, coalesce(list_contains(path, member_sponsor_id), false) AS cyclic
FROM chain_members
QUALIFY distance = max(distance) OVER (PARTITION BY campaign, id)
