"""File sources: text lines, JSON lines, Parquet tables, and their streaming forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, column ``value``."""
    return spark.read.text(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines; absent fields are null.  Pass ``schema`` to skip inference."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def from_rows(spark: SparkSession, rows, schema, partitions: int | None = None) -> DataFrame:
    """Distribute a small in-memory collection as a table."""
    df = spark.createDataFrame(rows, schema)
    return df.repartition(partitions) if partitions else df


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A Parquet table, pruned to ``columns`` so the scan reads only those."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, path: str, *, files_per_trigger: int | None = None,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or folder as a stream of its rows.

    New files that appear in the folder are picked up on later triggers;
    ``files_per_trigger`` bounds the intake of each trigger.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def stream_json_dir(spark: SparkSession, path: str, schema: T.StructType | str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Pick up new JSON-lines files in a folder as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(path)


def stream_text_dir(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Pick up new text files in a folder as a stream of lines (``value``)."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.text(path)
