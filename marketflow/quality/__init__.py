"""Data quality check suites, and audits that list the rows causing a check to fail."""
