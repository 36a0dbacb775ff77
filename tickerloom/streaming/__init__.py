"""Structured Streaming jobs that incrementally update store tables as feed files arrive.

Late data is always accepted, so there is no watermark and state never expires. Per-key aggregates
are kept in Spark's state store. All other state is kept in partitioned tables, where each
micro-batch reads and rewrites only the affected partitions. In both cases, rows are pre-aggregated
before the shuffle to mitigate ticker skew.

Every job takes ``every`` and ``max_files``; see ``runner.start``, ``runner.read_landing_stream``.
"""
