SELECT campaign, id, topline_id, generation,
       ((dense_rank() OVER (ORDER BY campaign) + 9) // 10)::INT AS step_number
FROM labelled_accounts
