"""Lookups built from the dimension tables: locations, staff and concept names."""
