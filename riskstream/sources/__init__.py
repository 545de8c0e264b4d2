"""Readers and writers for payment tables, message logs and sinks."""

from riskstream.sources.tables import (
    append_partitioned,
    read_table,
    read_training_csv,
    shared_dir,
    write_partitioned,
)

__all__ = [
    "append_partitioned",
    "read_table",
    "read_training_csv",
    "shared_dir",
    "write_partitioned",
]
