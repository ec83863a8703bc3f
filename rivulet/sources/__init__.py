"""Readers and writers: tables with fixed schemas, text files, and file-fed streams."""

from rivulet.sources.tables import SCHEMAS, read_table, table_path
from rivulet.sources.text_files import read_text_lines, write_text_files
from rivulet.sources.streams import read_stream, read_topic_records

__all__ = ["SCHEMAS", "read_table", "table_path", "read_text_lines", "write_text_files",
           "read_stream", "read_topic_records"]
