"""Data quality audits and repairs for the register."""
