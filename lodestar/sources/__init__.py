"""Readers that turn raw tables into typed DataFrames."""

from lodestar.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
