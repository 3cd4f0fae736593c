"""Streaming jobs that incrementally update tables from the order stream and the change feed.

Rows may be duplicated or arbitrarily late and must still count exactly once, so none are dropped by
a watermark. Per-key state is kept in Spark's RocksDB state store, where a micro-batch accesses only
its own keys. Results are written as deltas to a :class:`~branchwise.streaming.journal.Journal` and
can be read by job name with :func:`~branchwise.streaming.results.read_stream_table`.
"""
