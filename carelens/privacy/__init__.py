"""Pseudonymisation of the server database, and an audit for residual PII."""
