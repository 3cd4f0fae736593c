"""Calendar lookups and reports that track accounts across campaigns."""
