"""Models trained on the register's data."""
