"""Exact highest inner products by a bit-sliced index.

Vectors are quantised to integers. An index block holds each attribute's high bits as slices:
one bitmap over the block's rows for each bit. A query adds the slices, shifted by the bits of its
weights, with full adders on whole bitmaps, which gives the slices of every row's score up to the
bits that were left out. The top rows are selected from the most significant slice downward, and all
rows that the missing bits could still lift among them are scored exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table

SCALE = 256
SLICES = 6            # high bits of an attribute that the index adds up
BLOCK_ROWS = 8192
GROUP_QUERIES = 2048  # queries that visit a block together


class BitSlicedIndex:
    """Slices of the attributes of a block of integer vectors."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.rows = len(values)
        self.low = values.min(axis=0)
        spread = int((values - self.low).max())
        self.shift = max(spread.bit_length() - SLICES, 0)
        high = (values - self.low) >> self.shift
        self.valid = self._bitmap(np.ones((1, self.rows), bool))[0]
        planes = np.concatenate([self._bitmap((high.T >> b & 1).astype(bool)) for b in range(SLICES)])
        self.planes = np.concatenate([planes, ~planes])  # complements serve negative weights

    @staticmethod
    def _bitmap(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits, axis=1, bitorder="little")
        return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)

    def _add(self, weights: np.ndarray) -> list[np.ndarray]:
        """Slices of the weighted sum of all attributes, least significant first."""
        size, width = np.abs(weights), len(weights)
        levels: dict[int, list[np.ndarray]] = {}
        for bit in range(int(size.max()).bit_length()):
            attributes = np.flatnonzero(size >> bit & 1)
            for b in range(SLICES):
                place = b * width + attributes + np.where(weights[attributes] < 0, SLICES * width, 0)
                levels.setdefault(bit + b, []).append(place)
        slices, carried, level = [], [], 0
        while levels or carried:
            parts = [self.planes[np.concatenate(levels.pop(level))]] if level in levels else []
            stack = np.concatenate(parts + carried) if parts or carried else self.valid[None] & np.uint64(0)
            carried = []
            while len(stack) > 1:
                n = max(len(stack) // 3, 1)
                a, b = stack[:n], stack[n:2 * n]
                if len(stack) > 2:
                    c, rest = stack[2 * n:3 * n], stack[3 * n:]
                    odd = a ^ b
                    carried.append(a & b | c & odd)
                    stack = np.concatenate([odd ^ c, rest])
                else:
                    carried.append(a & b)
                    stack = a ^ b
            slices.append(stack[0])
            level += 1
        return slices

    def candidates(self, weights: np.ndarray, k: int) -> np.ndarray:
        """A superset of the k rows with the highest inner products, ties included."""
        if self.rows <= k or not weights.any():
            return np.arange(self.rows)
        slices = self._add(weights)
        surely, maybe, bound = self.valid & np.uint64(0), self.valid, 0
        for level in range(len(slices) - 1, -1, -1):
            with_bit = surely | maybe & slices[level]
            if int(np.bitwise_count(with_bit).sum()) >= k:
                maybe = maybe & slices[level]
                bound |= 1 << level
            else:
                surely, maybe = with_bit, maybe & ~slices[level]
        # the bits left out of all attributes are worth this much of a high bit at most
        missing = int(np.abs(weights).sum()) * ((1 << self.shift) - 1)
        bound = max(bound - -(-missing >> self.shift) - 1, 0)
        above, equal = self.valid & np.uint64(0), self.valid
        for level in range(len(slices) - 1, -1, -1):
            if bound >> level & 1:
                equal = equal & slices[level]
            else:
                above, equal = above | equal & slices[level], equal & ~slices[level]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little")[:self.rows])


def usable(vector: Column) -> Column:
    """True for vectors with components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def highest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k rows of ``vectors`` with the highest integer inner products for each row of ``queries``.

    Both have vec_id and embedding; returns query_id, rank (from 1), vec_id and score, ties going
    to the smaller vec_id. Rows with a query's own id are no candidates for it. Rows with a null id,
    a null vector or a component that is null or not finite take no part; vectors are compared with
    those of their own length. A repeated query counts once, a repeated candidate as often as it occurs.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return (df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                .filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                .withColumn("width", F.size("embedding")))

    rows, asked = prepared(vectors), prepared(queries).dropDuplicates(["vec_id"])
    blocks = max(1, math.ceil(vectors.count() / BLOCK_ROWS))
    groups = max(1, math.ceil(queries.count() / GROUP_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    placed = (rows.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int"))
              .withColumn("group", every(groups)))
    sent = (asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
            .withColumn("block", every(blocks)))

    def search(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(group):
            integers = lambda df: np.floor(SCALE * np.stack(df["embedding"].to_numpy())).astype(np.int64)
            ids, index = block["vec_id"].to_numpy(), BitSlicedIndex(integers(block))
            for own, weights in zip(group["vec_id"].to_numpy(), integers(group)):
                near = index.candidates(weights, k + int((ids == own).sum()))
                near = near[ids[near] != own]
                scores = index.values[near] @ weights
                best = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["width", "block", "group"]
    found = (placed.groupBy(*keys).cogroup(sent.groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k highest inner products of every vector whose id is divisible by 50, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return highest_products(vectors, vectors.filter("vec_id % 50 = 0"), k)
