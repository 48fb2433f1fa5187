"""Join helpers: size-checked broadcast of lookup tables and joins on keys with hot values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that is broadcast explicitly. Larger tables are
# left to adaptive execution, which picks a shuffle join from runtime sizes.
LOOKUP_BROADCAST_ROWS = 200_000

# Parts that the rows of one key are dealt into by ``join_hot_key``.
HOT_KEY_PARTS = 8


def is_small(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows; counts one more at most."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even for
    a table that turns out to be large; such a table is joined by shuffle.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def join_hot_key(rows: DataFrame, table: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Inner join on ``key``, one value of which may hold a large share of ``rows``.

    The rows of a key are dealt into parts by ``spread_by``, and each part meets its
    own copy of the rows of ``table``. A later grouping by ``key`` and ``spread_by`` cannot
    keep the layout of such a join, so adaptive execution is free to split large
    parts further, which it is not after a join on ``key`` alone.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(HOT_KEY_PARTS)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(HOT_KEY_PARTS - 1)))
    return (rows.withColumn("_part", part)
            .join(table.withColumn("_part", copies), [key, "_part"]).drop("_part"))
