"""Readers for the register's tables and files, and writers for tables, exports and intermediate results."""
