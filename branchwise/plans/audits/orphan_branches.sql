SELECT *, count(*) OVER (PARTITION BY campaign, break_id) AS branch_size
FROM (
    SELECT campaign, id, CASE WHEN cyclic THEN 'cycle' ELSE 'missing_sponsor' END AS cause,
           CASE WHEN cyclic THEN list_min(e.path[:list_position(e.path, member_sponsor_id)])
                ELSE member_sponsor_id END AS break_id,
           distance + 1 AS chain_length
    FROM chain_ends e
    JOIN labelled_accounts USING (campaign, id)
    WHERE topline_id IS NULL
)
