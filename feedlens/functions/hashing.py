"""Seeded hashes for repeatable samples and splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 9745


def seeded_md5(seed: int, *parts: Column) -> Column:
    """Lower-case hex MD5 of ``'<seed>:' + part1 + ':' + part2 ...`` in UTF-8."""
    pieces: list[Column] = [F.lit(f"{seed}:")]
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit(":"))
        pieces.append(part.cast("string"))
    return F.md5(F.concat(*pieces))


def unit_fraction(hex_digest: Column) -> Column:
    """First 8 hex digits of a digest as an unsigned integer over 2^32, in [0, 1)."""
    return F.conv(F.substring(hex_digest, 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)
