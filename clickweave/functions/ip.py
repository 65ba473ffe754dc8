"""IPv4 address helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOTTED_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(col: Column) -> Column:
    """Numeric value a*2^24 + b*2^16 + c*2^8 + d of a dotted IPv4 address.

    Null unless the text is exactly four '.'-separated decimal numbers 0-255.
    Pass a column reference: the argument is used several times.
    """
    parts = F.split(col, r"\.")
    octets = [F.get(parts, i).try_cast("int") for i in range(4)]
    valid = col.rlike(DOTTED_QUAD)
    for o in octets:
        valid = valid & (o <= 255)
    value = (
        F.shiftleft(octets[0].cast("long"), 24)
        + F.shiftleft(octets[1].cast("long"), 16)
        + F.shiftleft(octets[2].cast("long"), 8)
        + octets[3].cast("long")
    )
    return F.when(valid, value)
