"""Column-level functions: epoch parsing, calendar parts, text and math helpers."""

from postlens.functions.numeric import erfc, flags_to_int, log10_positive
from postlens.functions.hashing import salted_md5

__all__ = [
    "erfc",
    "flags_to_int",
    "log10_positive",
    "salted_md5",
]
