"""Structured Streaming jobs that incrementally update warehouse tables.

No job uses a watermark, so late order lines and updates are always processed. Writes are idempotent, so
replaying a micro-batch after a restart never loses or duplicates data.
"""
