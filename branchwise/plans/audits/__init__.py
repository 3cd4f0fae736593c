"""Data quality checks for rows and sponsor links that would cause problems in other jobs."""
