"""Jobs that label the rosters with toplines and generations and store the labels."""
