"""Sources and sinks: stored tables, delivered files, published CSV and catalog tables."""

from skylane.sources.files import (
    TIMESTAMP_FORMAT,
    files_named,
    read_delivered_csv,
    read_landed_feed,
    register_csv_table,
    write_csv_table,
)
from skylane.sources.tables import TABLES, flatten_feed, read_table

__all__ = [
    "TABLES",
    "TIMESTAMP_FORMAT",
    "files_named",
    "flatten_feed",
    "read_delivered_csv",
    "read_landed_feed",
    "read_table",
    "register_csv_table",
    "write_csv_table",
]
