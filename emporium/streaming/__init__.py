"""Incremental daily totals over raw files as they arrive."""
