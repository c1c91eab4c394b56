"""Readers and writers for the raw tap feed and its dimensions."""

from tapline.sources.tables import read_table, read_taps, RAW_TAPS_SCHEMA

__all__ = ["RAW_TAPS_SCHEMA", "read_table", "read_taps"]
