"""Readers for files, tables, broker records, sockets and JDBC databases."""

from riverbed.sources.files import (
    from_rows,
    read_json,
    read_lines,
    read_table,
    stream_json_dir,
    stream_table,
    stream_text_dir,
)
from riverbed.sources.socket import stream_socket

__all__ = [
    "from_rows",
    "read_json", "read_lines", "read_table", "stream_json_dir",
     "stream_socket", "stream_table", "stream_text_dir",
]
