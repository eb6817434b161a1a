"""Replication, denormalisation and impact reporting for public licensing systems, on Spark."""

__version__ = "0.1.0"
