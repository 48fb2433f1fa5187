"""Shuffle a table of any size uniformly into shards, in two passes.

The first pass scatters rows over buckets that fit into a task's memory, by a seeded
hash of each row's place in the table. The second shuffles each bucket in memory
(Fisher-Yates) and writes it. The buckets in order are one random order of all
rows, which is cut into shards whose row counts are at most one apart.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from feedlens.llm.tables import free_name, read_table, with_place
from feedlens.sources.stages import materialize

BUCKET_BYTES = 32_000_000  # text in a bucket, on average
ROW_BYTES = 64             # what a row takes beside its text


def shuffled_shards(table: DataFrame, shards: int, text: str = "text", seed: int = 7,
                    bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``table`` with a shard (from 0) and a slot (from 0, without gaps) for each row.

    The same table, seed and bucket size give the same order. Nulls, equal rows and repeated ids
    are ordinary rows; an empty table stays empty. Columns named shard or slot are replaced.
    A bucket's size counts some bytes for each row, so that many rows without text are split as well.
    """
    table = table.drop("shard", "slot")
    size = table.agg(F.count("*").alias("rows"), F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).alias("bytes")).first()
    buckets = max(1, math.ceil((size["bytes"] or 0) / bucket_bytes))
    bucket, place = free_name(table, "bucket"), free_name(table, "place")
    scattered = (with_place(table, place).withColumn(place, F.xxhash64(F.lit(seed), place))
                 .withColumn(bucket, F.pmod(F.xxhash64(place), F.lit(buckets)).cast("int"))
                 .repartitionById(buckets, F.col(bucket)))

    def shuffle(batches):
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        part = pa.Table.from_batches(rows)
        number = part[bucket][0].as_py()
        in_order = part.take(pa.array(np.argsort(part[place].to_numpy())))  # however the rows arrived
        order = np.random.default_rng([seed, number]).permutation(len(part))
        mixed = in_order.take(pa.array(order)).drop_columns([place, bucket])
        mixed = (mixed.append_column(place, pa.array(np.arange(len(part)), pa.int64()))
                 .append_column(bucket, pa.array(np.full(len(part), number), pa.int32())))
        yield from mixed.to_batches(max_chunksize=2000)

    schema = StructType(table.schema.fields + [StructField(place, LongType()), StructField(bucket, IntegerType())])
    mixed = materialize(scattered.mapInArrow(shuffle, schema), "shuffled")
    # one row for each bucket of 32 MB: 50 MB of offsets for 100 TB, so they may be broadcast
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (mixed.groupBy(bucket).count()
               .select(bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    rows = max(size["rows"], 1)
    position = F.col("offset") + F.col(place)
    shard = F.expr(f"(offset + `{place}`) * {shards} div {rows}")
    first = F.expr(f"(shard * {rows} + {shards - 1}) div {shards}")  # position of the shard's slot 0
    return (mixed.join(F.broadcast(offsets), bucket).withColumn("shard", shard)
            .withColumn("slot", position - first).withColumn("shard", F.col("shard").cast("int"))
            .select(*table.columns, "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files for each shard, its rows ordered by slot within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Place of every document in ``shards`` shuffled shards of equal row counts.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law ('rows': counts are at most one
    apart), shard, slot and grown_shard (null: only placement by key has one).
    """
    placed = shuffled_shards(read_table(spark, folder, "documents").select("doc_id", "text"), shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
