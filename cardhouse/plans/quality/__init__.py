"""Data quality checks on incoming feeds and stored tables. Each check is read-only and returns its findings."""
