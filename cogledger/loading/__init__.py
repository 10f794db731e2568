"""Jobs that modify stored tables. Each change is a single atomic commit."""
