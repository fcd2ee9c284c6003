"""Structured Streaming jobs that update tables as files arrive in the source directories.

Rows can arrive weeks late and duplicates arbitrarily far apart, yet each must be counted exactly
once, so no job sets a watermark. Streaming deduplication would then keep every ID in executor state
indefinitely. Instead, each micro-batch is deduplicated against a table of previously seen rows,
reading only the affected date partitions.

A job restarted with the same `output_dir` resumes where it stopped. By default it processes all
available files and returns its table; with `every_seconds` it keeps running.
"""
