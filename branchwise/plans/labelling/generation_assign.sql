SELECT campaign, id, sponsor_id, generation
FROM current_official
LEFT JOIN official_generations USING (campaign, id)
