"""Structured Streaming jobs that keep a store up to date as input lands.

Each `start_*` function takes a streaming DataFrame, a store and a checkpoint location, and returns
the running query. By default the query processes all available data and stops; restarted with the same
checkpoint, it resumes. No job uses a watermark, because exports arrive days late and must not be dropped.
"""
