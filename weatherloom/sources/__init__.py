"""Readers for the stored tables and the raw logs, always with declared schemas."""

from weatherloom.sources.tables import read_table, scan_weather, table_path

__all__ = ["read_table", "scan_weather", "table_path"]
