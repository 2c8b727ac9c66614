"""Structured Streaming jobs that incrementally update stores and tables.

No job uses a watermark, because corrections and backfills can arrive arbitrarily late and must not be dropped.
Batch processing is idempotent, so results do not depend on restarts, arrival order or batch boundaries.
"""
