"""Readers and writers."""

from quarry.sources.tables import (
    read_catalog,
    read_edge_list,
    read_header_csv,
    read_json_lines,
    read_matrix,
    read_table,
    read_text_lines,
)
from quarry.sources.sinks import (
    python_repr_string,
    write_header_csv,
    write_lines,
    write_pair_lines,
)

__all__ = [
    "read_catalog",
    "read_edge_list",
    "read_header_csv",
    "read_json_lines",
    "read_matrix",
    "read_table",
    "read_text_lines",
    "python_repr_string",
    "write_header_csv",
    "write_lines",
    "write_pair_lines",
]
