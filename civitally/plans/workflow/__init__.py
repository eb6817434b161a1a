"""Reports on application workflow and processing times across offices."""
