"""Data quality audits that detect rows missed, dropped or duplicated by the sync jobs."""
