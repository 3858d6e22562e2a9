"""Shared transformations for the relational clinical tables: people, doses and weights."""
