"""Bank customers: hypothesis tests, feature preparation and churn models."""
