"""Structured Streaming jobs that update stores incrementally as files arrive.

Late data is always accepted, so there are no watermarks. Bounded state is kept in Spark's state store.
Per-loan and per-customer state is kept in the output tables, so that it doesn't accumulate on executors.
"""
