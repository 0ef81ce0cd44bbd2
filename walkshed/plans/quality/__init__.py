"""Model data quality checks, source audits and feed monitoring."""
