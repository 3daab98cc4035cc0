"""Seeded hashes that make sampling and splitting reproducible."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def salted_md5(key: Column | str, salt: str) -> Column:
    """Lower-case md5 hex digest of ``salt`` followed by the key text.

    The digest depends only on the key, never on partitioning or row order.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(salt), key_col.cast("string")))
