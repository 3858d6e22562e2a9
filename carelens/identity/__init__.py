"""Identity resolution: duplicate registrations and family relationships."""
