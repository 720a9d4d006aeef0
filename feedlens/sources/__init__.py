"""Readers for the raw tables and for folders of text, as batch DataFrames or as streams."""

from feedlens.sources.tables import read_table, stream_counter, stream_lines, stream_table

__all__ = ["read_table", "stream_counter", "stream_lines", "stream_table"]
