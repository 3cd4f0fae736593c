WITH purchases AS (SELECT * FROM account_orders WHERE qv > 0),
members AS (
    SELECT a.topline_id, a.path[2] AS leg_id,
           (SELECT count(*) = 1 FROM current_accounts r
            WHERE r.campaign = a.campaign AND r.sponsor_id = a.id) AS is_stacked,
           NOT EXISTS (FROM purchases p WHERE p.account_key = a.account_key) AS is_sham,
           EXISTS (FROM purchases p JOIN order_returns r ON r.reversed_order_id = p.order_id
                   WHERE p.account_key = a.account_key AND p.campaign = a.campaign) AS is_returned,
           EXISTS (FROM account_changes c
                   WHERE c.op = 'U' AND c.campaign = a.campaign AND c.id = a.id
                     AND c.sponsor_id IS DISTINCT FROM a.sponsor_id) AS is_shuffled
    FROM labelled_accounts a
    WHERE a.generation > 1 AND a.campaign IN (SELECT campaign FROM campaigns)
),
legs AS (
    SELECT topline_id, leg_id, count(*) AS n, count(*) FILTER (is_stacked) AS stacked,
           count(*) FILTER (is_sham) AS sham, count(*) FILTER (is_returned) AS returned,
           count(*) FILTER (is_shuffled) AS shuffled
    FROM members
    GROUP BY ALL
),
signs AS (
    SELECT *, [
        {'cases': stacked, 'p': sum(stacked) OVER () / sum(n) OVER ()},
        {'cases': sham, 'p': sum(sham) OVER () / sum(n) OVER ()},
        {'cases': returned, 'p': sum(returned) OVER () / sum(n) OVER ()},
        {'cases': shuffled, 'p': sum(shuffled) OVER () / sum(n) OVER ()}
    ] AS counts
    FROM legs
),
excesses AS (
    SELECT * EXCLUDE (counts), [
        if(s.cases > n * s.p, (s.cases - n * s.p) / sqrt(n * s.p * (1 - s.p)), 0) FOR s IN counts
    ] AS excess
    FROM signs
)
SELECT * EXCLUDE (excess), excess[1] + excess[2] + excess[3] + excess[4] AS score,
       row_number() OVER (ORDER BY score DESC, topline_id, leg_id) AS place
FROM excesses
