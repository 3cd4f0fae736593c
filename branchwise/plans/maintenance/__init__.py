"""Jobs that load and correct stored rosters."""
