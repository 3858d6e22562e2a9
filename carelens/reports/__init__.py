"""The published row-level reports."""
