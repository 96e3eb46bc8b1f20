"""Output tables: the lake, the profile store, the quarantine and run records."""
