"""The JSON document store: parsing, flat views, form answers and uploads."""
