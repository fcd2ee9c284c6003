"""Report tables consumed by the dashboards.

Each module has a `build_...` function that transforms input DataFrames, and a job named after the
report that reads the sources, overwrites the output table and returns it.
"""
