SELECT return_order_id, outcome,
       if(outcome = 'charged', campaign, NULL) AS campaign, if(outcome = 'charged', id, NULL) AS id,
       if(outcome = 'charged', topline_id, NULL) AS topline_id,
       if(outcome = 'charged', qv, NULL) AS qv
FROM (
    SELECT r.return_order_id, p.campaign, p.id, l.topline_id, o.qv,
           CASE WHEN o.order_id IS NULL OR p.order_id IS NULL THEN 'unmatched'
                WHEN o.account_key = p.account_key AND o.qv < 0 AND p.qv > 0
                     AND p.ordered_at <= o.ordered_at THEN 'charged'
                ELSE 'invalid' END AS outcome
    FROM (SELECT DISTINCT * FROM order_returns) r
    LEFT JOIN unique_orders o ON o.order_id = r.return_order_id
    LEFT JOIN order_owners p ON p.order_id = r.reversed_order_id
    LEFT JOIN labelled_accounts l ON l.campaign = p.campaign AND l.id = p.id
)
