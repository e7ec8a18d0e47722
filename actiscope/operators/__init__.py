"""DataFrame operators: engagement analytics, anomaly checks and log quality checks."""
