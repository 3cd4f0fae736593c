SELECT row_id, campaign, id, CASE WHEN cleared THEN NULL ELSE a.sponsor_id END AS sponsor_id,
       CASE WHEN cleared THEN a.sponsor_id END AS former_sponsor_id
FROM (
    SELECT *, campaign BETWEEN 201819 AND 201907 AND (sponsor_id = 0 OR sponsor_id = id) AS cleared
    FROM accounts
) a
