"""Registry-agnostic DataFrame operators for merges, row numbering, graphs and similarity."""
