"""Structured Streaming jobs over arriving submission files."""

from postlens.streaming.incremental import (
    current_author_counts,
    start_author_counts,
    start_incremental_clean,
)

__all__ = ["current_author_counts", "start_author_counts", "start_incremental_clean"]
