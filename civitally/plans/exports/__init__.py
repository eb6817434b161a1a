"""Jobs that move tables between files and databases, and prepare rows for loading."""
