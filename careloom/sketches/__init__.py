"""Approximate aggregations and sampling with fixed memory usage, regardless of table size."""
