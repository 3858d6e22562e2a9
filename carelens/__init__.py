"""Spark jobs for a child immunisation register: reports, data repair, pseudonymisation and indicators."""

__version__ = "0.1.0"
