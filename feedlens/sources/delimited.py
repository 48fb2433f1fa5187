"""Comma- or tab-separated interchange with tools outside the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedlens.sources.stages import materialize

# RFC 4180 style: quote only fields holding the separator, a quote or a line
# break, and double embedded quotes. Blanks around a value belong to it.
CSV_OPTIONS = {"quote": '"', "escape": '"', "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# On read, an unquoted empty field is NULL and a quoted one ("") the empty
# string: the parser reports unquoted empties as the null marker, so the
# marker must differ from the empty string.
READ_NULL_MARKER = "\u0000"
CORRUPT = "_corrupt_record"


def export_delimited(df: DataFrame, path: str, header: bool = True, single_file: bool = False,
                     sep: str = ",") -> None:
    """Write ``df`` as delimited text shards, each with its own header line.

    ``single_file`` funnels the table through one task to produce exactly one
    data file; use it only for tables known to be small (reports, samples).
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("header", header) \
        .option("sep", sep).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Rows parsed with a declared schema, and the raw lines that did not parse.

    A header line is skipped, never read as data. Quoted fields may hold
    line breaks, so each file is parsed whole (one task per file); exports
    are sharded into many files, which keeps the read parallel.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])
    raw = spark.read.schema(with_corrupt).options(**CSV_OPTIONS).option("header", header) \
        .option("sep", sep).option("mode", "PERMISSIVE").option("nullValue", READ_NULL_MARKER) \
        .option("multiLine", True).option("columnNameOfCorruptRecord", CORRUPT).csv(path)
    # Spark will not plan a query that needs only the corrupt-record column
    # of a raw CSV scan, so the parsed rows are written once and both outputs
    # read that table.
    raw = materialize(raw, "delimited")
    names = [f.name for f in schema.fields]
    good = raw.where(F.col(CORRUPT).isNull()).select(*names)
    rejects = raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"))
    return good, rejects


def append_report(rows: DataFrame, path: str, new_file: bool) -> None:
    """Start a report table (``new_file``) or append rows to it, each file with a header."""
    rows.coalesce(1).write.mode("overwrite" if new_file else "append") \
        .options(**CSV_OPTIONS).option("header", True).csv(path)


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("header", True) \
        .option("nullValue", READ_NULL_MARKER).option("multiLine", True).csv(path)


def write_embedding_csv(df: DataFrame, path: str, vector_cols: list[str]) -> None:
    """Write an embedding table as CSV with each vector as a JSON array; ids stay text."""
    out = df.select(*[F.to_json(F.col(c)).alias(c) if c in vector_cols else F.col(c)
                      for c in df.columns])
    export_delimited(out, path)


def read_embedding_csv(spark: SparkSession, path: str, schema: StructType,
                       vector_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Read an embedding CSV; vector columns are JSON arrays parsed to ``array<float>``.

    Returns the rows and the lines that did not parse. ``schema`` names the
    vector columns as strings; they come back as float arrays.
    """
    rows, rejects = read_delimited(spark, path, schema)
    parsed = rows.select(*[F.from_json(F.col(c), "array<float>").alias(c) if c in vector_cols
                           else F.col(c) for c in rows.columns])
    return parsed, rejects
