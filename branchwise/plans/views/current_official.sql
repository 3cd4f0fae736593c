-- The latest loaded row of each account in the official register.
SELECT campaign, id, sponsor_id
FROM official_accounts
WHERE campaign IS NOT NULL AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY campaign, id ORDER BY row_id DESC) = 1
