"""Reading raw inputs and storing, exporting and ingesting tables."""

from growthlens.sources.raw import RAW_TABLES, read_raw, read_raw_tables
from growthlens.sources.tables import publish_view, read_table, save_table, table_location

__all__ = ["RAW_TABLES", "read_raw", "publish_view", "read_raw_tables", "read_table", "save_table", "table_location"]
