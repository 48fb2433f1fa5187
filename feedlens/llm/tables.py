"""Shared steps of the text jobs: reading tables, folds, labelled samples and
kernels that add columns to Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from feedlens.sources.stages import materialize

# Largest number of labelled rows that any classifier here is fitted on.
MAX_LABELLED_ROWS = 20_000

# Rows whose texts a kernel holds as Python objects at once.
SLICE_ROWS = 500

# Rows in an Arrow batch. Spark's own 10,000 rows of long texts would fill a worker's memory.
BATCH_ROWS = 1000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Lowers the session's rows per Arrow batch if it is larger than texts allow."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_place(table: DataFrame, name: str) -> DataFrame:
    """``table`` with a column that names each row by its file and its position there.

    The names are the same in every scan, however Spark splits the files, so rows chosen in one scan can
    be looked up in another. A table that does not come straight from files is written first.
    """
    try:
        table.select("_metadata.row_index")
    except AnalysisException:
        table = materialize(table, "table")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("position"))
    return table.select("*", place.alias(name))


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of an id written as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % divisor


def share(spark: SparkSession, model: object) -> Callable[[], object]:
    """Broadcast a model of bounded size; the result, called in a task, gives the model."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(packed.value)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def labelled_sample(documents: DataFrame, labels: DataFrame, target: str, learn: Column,
                    max_rows: int = MAX_LABELLED_ROWS) -> DataFrame:
    """Different texts with their 0/1 label: at most ``max_rows`` labelled ids in hash order.

    ``learn`` selects the label rows that may be learned from. The ids are
    bounded by ``max_rows`` and therefore broadcast; the documents are not moved.
    """
    ids = (labels.filter(F.col(target).isNotNull() & F.col("doc_id").isNotNull() & learn)
           .groupBy("doc_id").agg(F.max(target).cast("int").alias("label"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
            .groupBy("text").agg(F.min(F.struct("doc_id", "label")).alias("first"))
            .select("first.doc_id", "text", "first.label"))


def add_columns(df: DataFrame, text: str, fields: list[StructField],
                kernel: Callable[[], Callable[[list], list]]) -> DataFrame:
    """``df`` with new columns computed from its ``text`` column, batch by batch.

    ``kernel`` is called once in each task and returns the function that maps a
    list of texts (or nulls) to one list or array for each new column. A
    column of ``df`` that has the name of a new one is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    arrow = [to_arrow_schema(StructType([f])).field(0).type for f in fields]
    source = free_name(df, "source_text")
    position = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = kernel()
        for batch in (b.slice(a, SLICE_ROWS) for b in batches for a in range(0, len(b), SLICE_ROWS)):
            columns = compute(batch.column(position).to_pylist())
            yield pa.RecordBatch.from_arrays(
                batch.columns[:position] + [pa.array(c, t) for c, t in zip(columns, arrow)],
                names=[f.name for f in kept] + [f.name for f in fields])

    return (df.select(*[F.col(f"`{f.name}`") for f in kept], F.col(f"`{text}`").alias(source))
            .mapInArrow(run, StructType(kept + fields)))
