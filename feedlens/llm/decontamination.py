"""Find benchmark passages in a corpus, exactly and with DataFrame operations only.

Every benchmark item is cut into windows of ten words. A window occurs in a document
only if its rarest word does, so each window is joined to the corpus by that one word
(rarity is counted over the whole corpus), at the word's own position: a candidate that
would start before the document or end behind it is out, and the words of the others
are compared one by one. Common words never take part in the join.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.tables import free_name, read_table, with_place
from feedlens.sources.stages import materialize

WINDOW_WORDS = 10
# Windows that are broadcast at once (a few hundred bytes each); more are joined in blocks.
BLOCK_WINDOWS = 100_000

SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, with A-Z lower-cased."""
    plain = F.translate(text, string.ascii_uppercase + SEPARATORS,
                        string.ascii_lowercase + " " * len(SEPARATORS))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct (item_id, window) with ``size`` consecutive words; a shorter item is one window.

    An item without an id has windows like any other.
    """
    words = benchmark.select("item_id", words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (words.filter(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
            .distinct())


def occurrences(corpus: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the given ``windows`` stand in the ``corpus`` of (row, words): row, start, size, window."""
    placed = windows.select("window", F.posexplode("window").alias("place", "word"))
    counted = (corpus.select(F.explode("words").alias("word"))
               .join(F.broadcast(placed.select("word").distinct()), "word")
               .groupBy("word").count())
    # a word that no document has is rarest of all, and its window then matches nothing
    rarest = (placed.join(counted, "word", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("rarest"))
              .select("window", F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"),
                      F.size("window").alias("size")))
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.col("size") <= F.size("words"))
    equal = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("size")) == F.col("window")
    return (corpus.select("row", "words", F.posexplode("words").alias("at", "word"))
            .join(F.broadcast(rarest), "word").filter(F.when(fits, equal).otherwise(False))
            .select("row", start.alias("start"), "size", "window"))


def contamination(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Benchmark words and items of every document row.

    Returns two tables with a ``row`` number for each row of ``documents`` (repeated
    rows and null ids keep their own): (row, doc_id, n_words, n_hit) for all rows, and the
    distinct (row, item_id) pairs, which leave out items without an id. A null or empty text has no words. Items without
    words match nothing.
    """
    corpus = materialize(
        with_place(documents.select("doc_id", "text"), "row").select("row", "doc_id", words_of(F.col("text")).alias("words"))
        .withColumn("n_words", F.size("words").cast("long")), "words")
    windows = materialize(item_windows(benchmark), "windows")
    distinct = windows.select("window").distinct()
    blocks = max(1, math.ceil(distinct.count() / BLOCK_WINDOWS))
    found = None
    for block in range(blocks):
        part = distinct.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        hits = occurrences(corpus.select("row", "words"), part)
        found = hits if found is None else found.union(hits)
    found = materialize(found, "occurrences")
    # words of a document that any occurrence covers, each counted once
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.groupBy("row", "start").agg(F.max(F.col("start") + F.col("size")).alias("end"))
    reached = F.greatest(F.col("start"), F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = (spans.withColumn("new", F.greatest(F.col("end") - reached, F.lit(0)))
               .groupBy("row").agg(F.sum("new").alias("n_hit")))
    counts = (corpus.select("row", "doc_id", "n_words").join(covered, "row", "left")
              .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long")))
    items = found.select("row", "window").distinct().join(windows, "window").select("row", "item_id")
    items = items.filter(F.col("item_id").isNotNull()).distinct()
    return counts, items


def keep_uncontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their columns; null and empty texts stay."""
    row = free_name(documents, "row")
    documents = with_place(documents, row)
    counts, _ = contamination(documents, benchmark)
    hit = counts.filter("n_hit > 0").select(F.col("row").alias(row))
    return documents.join(hit, row, "left_anti").drop(row)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of every document.

    Returns doc_id, n_words, n_hit (words inside an occurrence of a benchmark window),
    n_items, items_sha256 (of the sorted, comma-joined item ids) and contaminated.
    """
    counts, items = contamination(read_table(spark, folder, "documents"),
                                  read_table(spark, folder, "benchmark"))
    listed = items.groupBy("row").agg(F.array_sort(F.collect_list(F.col("item_id").cast("string"))).alias("items"))
    joined = F.concat_ws(",", F.coalesce("items", F.array().cast("array<string>")))
    return counts.join(listed, "row", "left").select(
        "doc_id", "n_words", "n_hit",
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(joined.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
