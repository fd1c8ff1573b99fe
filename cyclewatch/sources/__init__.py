"""Readers and writers: Parquet tables, headed CSV folders and text logs."""

from cyclewatch.sources.tables import read_table, stream_table
from cyclewatch.sources.text_logs import read_log_files

__all__ = ["read_table", "stream_table", "read_log_files"]
