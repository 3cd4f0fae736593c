WITH loads AS (
    SELECT *, count(*) AS copies, campaign IS NOT NULL AND id IS NOT NULL AS keyed
    FROM (
        SELECT 'accounts' AS table_name, row_id, campaign, id, sponsor_id FROM accounts
        UNION ALL
        SELECT 'official_accounts', row_id, campaign, id, sponsor_id FROM official_accounts
    )
    GROUP BY table_name, row_id, campaign, id, sponsor_id
), flagged AS (
    SELECT *, keyed AND row_id = max(row_id) OVER same_key AS is_current,
           count(DISTINCT [sponsor_id]) OVER same_key > 1 AS has_conflict,
           EXISTS (
               SELECT 1 FROM loads s
               WHERE s.table_name = l.table_name AND s.campaign = l.campaign AND s.id = l.sponsor_id
           ) AS sponsor_found
    FROM loads l
    WINDOW same_key AS (PARTITION BY table_name, campaign, id)
)
SELECT table_name, campaign, sum(copies)::BIGINT AS row_count,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (NOT keyed) AS null_key_rows,
       count(*) FILTER (keyed AND NOT is_current) AS superseded_rows,
       count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (is_current AND has_conflict) AS sponsor_conflicts,
       count(*) FILTER (is_current AND sponsor_id = id) AS self_sponsored,
       count(*) FILTER (is_current AND sponsor_id > 500 AND NOT sponsor_found) AS missing_sponsor
FROM flagged
GROUP BY table_name, campaign
