"""Sinks that write results to a Parquet table store or a relational database."""
