"""Sources and sinks: raw extract readers and the versioned table store."""

from .extracts import (accepted_rows, extract_path, first_overlong_column, read_bronze_rows,
                       read_extract, rejected_rows)

__all__ = ["accepted_rows", "extract_path", "first_overlong_column", "read_bronze_rows",
           "read_extract", "rejected_rows"]
