"""Sources and sinks: declared-schema Parquet tables, CSV files and catalog tables."""

from panelkit.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
