"""Readers for the raw marketplace extracts, ingest, snapshots and sinks."""

from emporium.sources.market import Market, RAW_TABLES, load_market

__all__ = ["Market", "RAW_TABLES", "load_market"]
