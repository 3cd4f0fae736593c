SELECT campaign, id, sponsor_id, topline_id, generation
FROM labelled_accounts
WHERE campaign <> 201907
UNION ALL
SELECT * FROM corrected_labels WHERE campaign = 201907
