"""Telecom subscribers: ingestion, churn reports and nearest-neighbour churn prediction."""
