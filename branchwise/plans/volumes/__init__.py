"""Per-account volumes, payouts and indexes derived from the sponsor hierarchy."""
