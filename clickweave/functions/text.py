"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character at or below U+0020 (controls and the space), the set that
# Java's String.trim removes from both ends of a log line.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))


def strip_control(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.trim(col, F.lit(CONTROL_AND_SPACE))


def not_blank(col: Column) -> Column:
    """True when the string holds at least one non-white-space character."""
    return F.coalesce(col.rlike(r"\S"), F.lit(False))


def split_dropping_trailing_empty(col: Column, sep: str) -> Column:
    """Split on a literal one-character separator, dropping trailing empty pieces.

    Mirrors the usual "split, then discard empty fields at the end" convention:
    ``a|b||`` gives ``[a, b]`` while inner empty pieces are kept.
    """
    return F.split(F.rtrim(col, F.lit(sep)), "\\" + sep)
