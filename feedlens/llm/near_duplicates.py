"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits, each the majority vote of the document's hashed shingles.
To find all pairs of fingerprints with at most four different bits, the fingerprint is
cut into three segments. Of four differences, the two luckiest segments hold at most two
together, and two words that differ in at most two bits are always near a common
codeword of the binary Golay code. So each segment is decoded to the indices of all
codewords within four bits (one to six), and fingerprints meet in a join on the
indices of two segments. The join verifies the distance itself.

Documents with one fingerprint are one node, so that copies never become pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from feedlens.llm.components import connected_components
from feedlens.llm.tables import add_columns, free_name, read_table, with_place
from feedlens.sources.stages import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
GOLAY_GENERATOR = 0xAE3      # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length; the code has 23 bits
SLICE_SHINGLES = 200_000


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, as a signed 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of fewer
    words than ``size`` is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    last = min(size, len(words)) - 1
    spans = list(zip(starts[:len(words) - last].tolist(), ends[last:].tolist()))
    ones = np.zeros(64, np.int64)
    for a in range(0, len(spans), SLICE_SHINGLES):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED)
                           for s, e in spans[a:a + SLICE_SHINGLES]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the code's generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GOLAY_GENERATOR << (bit - 11))
    return rest


def error_patterns() -> np.ndarray:
    """For every syndrome, the error patterns of at most four bits that lead to it (-1: none)."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    table, used = np.full((2048, 6), -1), np.zeros(2048, int)
    for pattern, syndrome in zip(patterns, syndromes(patterns)):
        table[syndrome, used[syndrome]] = pattern
        used[syndrome] += 1
    return table


def fuzzy_keys(prints: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position in ``prints``, key and place for the codeword indices of every two segments.

    ``place`` has bit 1 for the first segment's nearest codeword and bit 2 for the second's.
    """
    each = []
    for first, length in SEGMENTS:
        word = (prints >> first) & ((1 << length) - 1)
        errors = table[syndromes(word)]
        # any 12 neighbouring bits tell a codeword of this cyclic code from all others
        each.append(np.where(errors < 0, -1, (word[:, None] ^ errors) >> 11))
    owners, keys, places = [], [], []
    for k, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        left, right = each[i][:, :, None], each[j][:, None, :]
        key = np.where((left < 0) | (right < 0), -1, k << 24 | left << 12 | right).reshape(len(prints), -1)
        owner, place = np.nonzero(key >= 0)
        owners.append(owner)
        keys.append(key[owner, place])
        width = table.shape[1]
        places.append((place // width == 0) + 2 * (place % width == 0))
    return np.concatenate(owners), np.concatenate(keys), np.concatenate(places)


def found_once(key: Column, place: Column, difference: Column) -> Column:
    """True for one or few of the keys that two fingerprints share, so that a pair is not made for each.

    Only the first two segments with at most two differences count, and equal segments, which
    share all their codewords, only by the nearest one.
    """
    masks = [((1 << length) - 1) << first for first, length in SEGMENTS]
    differing = [F.bit_count(difference.bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m))) for m in masks]
    once, earlier = F.lit(False), F.lit(False)
    for k, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        nearest = (((differing[i] > 0) | (place.bitwiseAND(F.lit(1)) > 0))
                   & ((differing[j] > 0) | (place.bitwiseAND(F.lit(2)) > 0)))
        once = once | (F.shiftright(key, 24) == k) & ~earlier & nearest
        earlier = earlier | (differing[i] + differing[j] <= 2)
    return once


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs (a, b) of distinct ``fingerprint`` values with at most ``max_bits`` (up to 4) different bits."""
    if max_bits > MAX_BITS:
        raise ValueError(f"the segments guarantee pairs of at most {MAX_BITS} different bits")

    def keys(batches):
        table = error_patterns()
        for batch in batches:
            for a in range(0, len(batch), 2000):
                part = batch["fingerprint"].to_numpy(np.int64)[a:a + 2000]
                owner, key, place = fuzzy_keys(part, table)
                yield pd.DataFrame({"key": key.astype(np.int32), "place": place.astype(np.int32),
                                    "print": part[owner]})

    keyed = prints.select("fingerprint").distinct().mapInPandas(keys, "key int, place int, print long")
    a, b = keyed.alias("a"), keyed.alias("b")
    difference = F.col("a.print").bitwiseXOR(F.col("b.print"))
    near = ((F.bit_count(difference) <= max_bits)
            & found_once(F.col("a.key"), F.col("a.place"), difference))
    # each fingerprint has hundreds of keys, which size estimates miss: without the hint the keys may be broadcast
    return (a.join(b.hint("merge"), (F.col("a.key") == F.col("b.key")) & (F.col("a.print") > F.col("b.print")) & near)
            .select(F.col("a.print").alias("a"), F.col("b.print").alias("b")).distinct())


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Group of every document row: row, doc_id, fingerprint (a long), component_id and leader_row.

    ``component_id`` is the smallest doc_id that can be reached over links, and ``leader_row`` its
    first row. Null ids come last; a group of null ids alone has a null component_id. Rows that
    repeat an id are rows of their own. Null and empty texts have fingerprint 0.
    """
    def kernel():
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    rows = with_place(documents.select("doc_id", "text"), "row")
    prints = materialize(add_columns(rows, "text", [StructField("fingerprint", LongType())], kernel).drop("text"),
                         "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first")
    distinct = materialize(prints.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    members = connected_components(fingerprint_links(distinct, max_bits)).toDF("fingerprint", "root")
    rooted = distinct.join(members, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    leaders = rooted.groupBy("root").agg(F.min("first").alias("leader"))
    named = rooted.join(leaders, "root").select("fingerprint", F.col("leader.doc_id").alias("component_id"),
                                                F.col("leader.row").alias("leader_row"))
    return prints.join(named, "fingerprint").select("row", "doc_id", "fingerprint", "component_id", "leader_row")


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group (its smallest doc_id), with the columns of ``documents``.

    Rows that repeat an id are documents of their own. All null, empty and blank texts are one group.
    """
    row = free_name(documents, "row")
    documents = with_place(documents, row)
    copies = (near_duplicate_groups(documents, shingle_words, max_bits)
              .filter("row <> leader_row").select(F.col("row").alias(row)))
    return documents.join(copies, row, "left_anti").drop(row)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (16 hex digits) and component_id."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
