"""Table definitions and XML-to-table mappings for the two registries."""
