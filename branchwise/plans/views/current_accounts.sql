-- The latest loaded row of each account in each campaign.
SELECT * EXCLUDE (row_id)
FROM accounts
WHERE campaign IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY campaign, id ORDER BY row_id DESC) = 1
