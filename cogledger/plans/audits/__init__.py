"""Import audits and data quality checks on facts."""
