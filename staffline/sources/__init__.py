"""Reading the raw HR tables and writing the derived store."""

from staffline.sources.raw import read_raw_tables, read_table

__all__ = ["read_raw_tables", "read_table"]
