"""Dotted IPv4 text to its 32-bit number, as a bigint."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four groups of one to three ASCII digits joined by dots, nothing around them.
_DOTTED = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"

# Addresses are bucketed by their top 16 bits for range lookups.
BUCKET_BITS = 16


def ipv4_to_number(text: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a valid address, else NULL.

    Valid means exactly four dot-separated groups of 1-3 ASCII digits, each
    0-255.  Longs are used throughout, so ``255.255.255.255`` is an ordinary
    address and never collides with an error value.
    """
    shaped = text.rlike(_DOTTED)
    parts = F.split(text, r"\.", 4)
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    number = octets[0] * F.lit(1 << 24) + octets[1] * F.lit(1 << 16) + octets[2] * F.lit(1 << 8) + octets[3]
    return F.when(shaped & in_range, number)


def bucket_of(number: Column) -> Column:
    """The /16 bucket (top 16 bits) of an address number."""
    return F.shiftright(number, BUCKET_BITS)
