WITH RECURSIVE holdings AS (
    SELECT DISTINCT id, account_key FROM current_accounts
), connected AS (
    SELECT DISTINCT id, id AS other_id FROM holdings
    UNION
    SELECT c.id, b.id
    FROM connected c
    JOIN holdings a ON a.id = c.other_id
    JOIN holdings b ON b.account_key = a.account_key
)
SELECT c.id, min(h.id) AS group_id, count(DISTINCT h.id) AS id_count,
       count(DISTINCT h.account_key) AS key_count
FROM connected c
JOIN holdings h ON h.id = c.other_id
GROUP BY c.id
