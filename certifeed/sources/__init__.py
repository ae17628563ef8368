"""Readers for the publisher's source data: catalogs, archives, XML documents and CSV files."""
