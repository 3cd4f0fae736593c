SELECT make_timestamp(epoch_us(o.ordered_at))::DATE AS order_date, a.topline_id,
       count(*) AS order_count,
       count(*) FILTER (epoch_us(o.received_at) - epoch_us(o.ordered_at) > 24 * 3600000000)
           AS late_orders,
       coalesce(sum(o.qv), 0)::DECIMAL(28, 2) AS qv
FROM order_owners o
LEFT JOIN labelled_accounts a USING (campaign, id)
GROUP BY order_date, a.topline_id
