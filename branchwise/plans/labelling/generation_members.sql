SELECT campaign, id, generation FROM official_generations
