WITH listed AS (
    SELECT campaign, unnest(generate_series(1, coalesce(max(generation), 0) + 1))::INT AS generation
    FROM labelled_accounts
    GROUP BY campaign
)
SELECT campaign, generation, count(id) AS account_count
FROM listed
LEFT JOIN labelled_accounts USING (campaign, generation)
GROUP BY campaign, generation
