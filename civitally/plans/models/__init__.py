"""Models for planning and audit: rejection probability, wait times, demand forecasting and anomaly detection."""
