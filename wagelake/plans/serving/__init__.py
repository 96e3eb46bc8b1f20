"""Profile lookups, profile exports and usage reports for the lookup service."""
