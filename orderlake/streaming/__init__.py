"""Structured Streaming jobs that keep tables up to date as raw files arrive.

They use no watermark, so late data is never dropped. Per-order state is persisted in a table, and results are
independent of batch boundaries, arrival order and restarts.
"""
