"""Scoring every row of one table against every row of another in bounded memory.

One side is cut into blocks that fit in a task's memory; the other side is streamed
past each block. Rows are dealt to (block, batch) parts and sorted so that a part's
block arrives before its stream: a task holds one block and one Arrow batch at a time,
however large either table is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.session import ship_package

HELD = "_held_"
# Most tasks of one scoring job. Beyond it a task takes several parts, one after the other.
MAX_TASKS = 20_000


def stream_past_blocks(held: DataFrame, held_key: str, block_rows: int, streamed: DataFrame,
                       streamed_key: str, batch_rows: int, prepare: Callable[[pd.DataFrame], Any],
                       score: Callable[[pd.DataFrame, Any], Iterator[pd.DataFrame]],
                       schema: StructType, max_tasks: int = MAX_TASKS, keys: str | None = None) -> DataFrame:
    """Rows that ``score`` makes of each batch of ``streamed`` and each block of ``held``.

    Blocks have about ``block_rows`` rows and keep rows of one ``held_key`` together.
    Each block is copied once per ``batch_rows`` streamed rows. ``prepare`` turns a block
    into what ``score`` needs; ``score`` yields its result in pieces. ``keys`` names an array
    column of ``streamed`` that lists held keys, in the type of ``held_key``: each block gets only those
    that it may hold, so that a long list is not copied to every block.
    """
    blocks = max(1, -(-held.count() // block_rows))
    batches = max(1, -(-streamed.count() // batch_rows))

    def part(block, batch):
        return (block * F.lit(batches) + batch).alias("_part")

    def block_of(key):
        return F.pmod(F.xxhash64(key), F.lit(blocks))

    batch = F.pmod(F.xxhash64(streamed_key), F.lit(batches))
    held_rows = held.select("*", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))).alias("_batch")).select(
        part(block_of(held_key), F.col("_batch")), F.lit(False).alias("_streamed"),
        *[F.col(c).alias(HELD + c) for c in held.columns])
    copies = streamed.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))
    if keys and blocks > 1:
        copies = copies.withColumn(keys, F.filter(keys, lambda key: block_of(key) == F.col("_block")))
    streamed_rows = copies.select(
        part(F.col("_block"), batch), F.lit(True).alias("_streamed"), *streamed.columns)
    rows = held_rows.unionByName(streamed_rows, allowMissingColumns=True) \
        .repartition(min(blocks * batches, max_tasks), "_part").sortWithinPartitions("_part", "_streamed")
    held_names, streamed_names = held.columns, streamed.columns
    result = to_arrow_schema(schema)

    def kernel(arrow_batches):
        current, waiting, state = None, [], None
        for arrow_batch in arrow_batches:
            table = pa.Table.from_batches([arrow_batch])
            for number in pc.unique(table["_part"]).to_pylist():
                if number != current:
                    current, waiting, state = number, [], None
                of_part = table.filter(pc.equal(table["_part"], number))
                block_part = of_part.filter(pc.invert(of_part["_streamed"]))
                stream_part = of_part.filter(of_part["_streamed"])
                if block_part.num_rows:
                    waiting.append(block_part.select([HELD + c for c in held_names]).rename_columns(held_names))
                if not stream_part.num_rows:
                    continue
                if waiting:
                    state, waiting = prepare(pa.concat_tables(waiting).to_pandas()), []
                if state is not None:
                    for piece in score(stream_part.select(streamed_names).to_pandas(), state):
                        yield from pa.Table.from_pandas(piece, result, preserve_index=False).to_batches()

    ship_package()
    return rows.mapInArrow(kernel, schema)
