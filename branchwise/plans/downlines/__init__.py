"""Reports on the downlines (descendants) and uplines (ancestors) of selected accounts."""
