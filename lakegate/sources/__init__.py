"""Readers for the tables the jobs consume."""

from lakegate.sources.tables import ChangeFeed, load_feed, read_table, slice_rows

__all__ = ["ChangeFeed", "load_feed", "read_table", "slice_rows"]
