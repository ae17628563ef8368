"""Read-only reports on the feed, the exports and the store.

Every report is a function taking `(spark, data_dir)`. Reports that can be expressed in SQL have an equivalent
DuckDB query in a `.sql` file of the same name, and the tests check that the results match.
"""
