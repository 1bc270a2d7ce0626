"""Batch jobs. Each writes to a :class:`~orderlake.sources.warehouse.Warehouse` and is safe to rerun."""
