"""Reading the stored tables and ingesting the CSV export."""

from forumlens.sources.tables import load_tables, read_table, register_views

__all__ = ["load_tables", "read_table", "register_views"]
