"""The fact cube and the impact dashboard's metrics."""
