"""Readers and writers: parquet tables, JSON Lines, CSV and raw dump text."""

from postlens.sources.json_lines import scan_json_inferred, scan_json_typed, write_json_gzip
from postlens.sources.dump import corrupt_lines, parse_dump_lines, read_dump_text
from postlens.sources.tables import read_table

__all__ = [
    "corrupt_lines",
    "parse_dump_lines",
    "read_dump_text",
    "read_table",
    "scan_json_inferred",
    "scan_json_typed",
    "write_json_gzip",
]
