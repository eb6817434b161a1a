"""Sync jobs and live aggregates implemented as resumable file streams."""
