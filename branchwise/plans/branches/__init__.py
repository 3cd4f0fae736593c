"""Management reports by branch (one branch per topline)."""
