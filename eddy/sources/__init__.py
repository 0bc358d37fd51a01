"""Table readers with declared schemas, and a replay source that feeds a stored table to a
streaming job."""

from eddy.sources.tables import SCHEMAS, read_table, table_path
from eddy.sources.replay import stream_files, stream_table

__all__ = ["SCHEMAS", "read_table", "table_path", "stream_table", "stream_files"]
