"""Fill-in-the-middle examples: move a random middle part of each text behind the rest.

A text is cut between units (runs of Latin letters, or single other characters). Their number comes
from ``regexp_count``; then one pattern for each row, with counted possessive groups for the prefix and the
middle, matches the whole text once and puts the three parts in their new order. Possessive groups
never step back, so the match takes linear time and no stack, however long the text is.
All of it is built-in functions on single rows: nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import read_table

UNIT = "[A-Za-z]++|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"
PLAIN_PERCENT = 10          # texts that stay as they are
SUFFIX_FIRST_PERCENT = 20   # of the others


def _draw(key: Column, seed: int, place: int) -> Column:
    """The ``place``-th (from 0) of a key's 32-bit random numbers."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("long")


def with_middle_last(df: DataFrame, key: str, text: str = "text", seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                     suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """``df`` with n_units, form, example, prefix_chars and middle_chars for each whole text.

    ``form`` is 'psm' (marked prefix, suffix, middle), 'spm' (suffix first) or 'plain' (the text itself, with null
    lengths). Texts that are null, empty or hold a mark stay plain. The random numbers depend on
    ``seed`` and the row's ``key`` alone; rows of one key are cut by the same numbers, a null key counts
    as an empty one. Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    units = F.regexp_count(whole, F.lit(UNIT)).cast("long")
    cuts = [_draw(F.col(key), seed, place) % (F.col("n_units") + 1) for place in (0, 1)]
    first, second = F.least(*cuts), F.greatest(*cuts)
    plain = (whole == "") | whole.rlike(MARKS) | (_draw(F.col(key), seed, 2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(_draw(F.col(key), seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    pattern = F.format_string(rf"(?s)\A((?:{UNIT}){{%d}}+)((?:{UNIT}){{%d}}+)(.*+)", first, second - first)
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    example = F.when(F.col("form") == "plain", whole).otherwise(F.regexp_replace(whole, pattern, order))
    prefix, _, middle = _parts(F.col("example"), F.col("form"))
    cut = F.col("form") != "plain"
    return (df.withColumn("n_units", units).withColumn("form", form).withColumn("example", example)
            .withColumn("prefix_chars", F.when(cut, F.length(prefix).cast("long")))
            .withColumn("middle_chars", F.when(cut, F.length(middle).cast("long"))))


def _parts(example: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, suffix and middle of a marked example; the marks occur in it only once each."""
    parts = F.split(example, MARKS)
    psm = form == "psm"
    return (F.when(psm, F.get(parts, F.lit(1))).otherwise(F.get(parts, F.lit(2))),
            F.when(psm, F.get(parts, F.lit(2))).otherwise(F.get(parts, F.lit(1))), F.get(parts, F.lit(3)))


def restored_text(example: Column, form: Column) -> Column:
    """The text that an example was made from; for a null or empty text, an empty one."""
    prefix, suffix, middle = _parts(example, form)
    return F.when(form == "plain", example).otherwise(F.concat(prefix, middle, suffix))


def fill_in_middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """The fill-in-the-middle example of every document, as digests.

    Returns doc_id, n (units), form, prefix_chars, middle_chars, output_sha256 and restored_sha256.
    """
    examples = with_middle_last(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id")
    return examples.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                           F.sha2(F.col("example").cast("binary"), 256).alias("output_sha256"),
                           F.sha2(restored_text(F.col("example"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))
