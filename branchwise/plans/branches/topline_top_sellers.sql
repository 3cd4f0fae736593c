SELECT campaign, topline_id,
       (row_number() OVER (PARTITION BY campaign, topline_id ORDER BY qv DESC, id))::INT AS place,
       id, account_name, generation, qv,
       qv::DOUBLE / (sum(qv) OVER (PARTITION BY campaign, topline_id))::DOUBLE AS branch_share
FROM labelled_accounts
WHERE topline_id IS NOT NULL AND qv > 0
QUALIFY place <= 10
