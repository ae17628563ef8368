"""Batch jobs that load a store, modify it or manage its data layout.

There are two layers. The jobs take a store and DataFrames or paths. The wrappers that take
`(spark, data_dir)` run a job on a temporary copy of the data directory's store and return the result
as a DataFrame, which makes them safe for dry runs.
"""
