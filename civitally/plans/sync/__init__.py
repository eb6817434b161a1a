"""Jobs that sync reporting tables with their source systems."""
