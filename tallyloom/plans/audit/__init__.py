"""Data quality audits across the raw tables."""
