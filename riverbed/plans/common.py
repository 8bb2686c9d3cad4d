"""Helpers shared by the jobs: table access and materialising results."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.session import scratch_path, table_path
from riverbed.sinks import write_quarantine


def load(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Table ``name`` of ``base_dir``, pruned to ``columns``."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it back.

    Used where a result feeds more than one output (a report and a file),
    so the work runs once and the lineage is cut at a durable copy.
    """
    path = scratch_path(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@dataclass(frozen=True)
class Outcomes:
    """Parsed records marked ``ok`` or not, which unpack to the well-formed and the rejected ones."""

    staged: DataFrame
    good_columns: list[str]
    bad_columns: list[str]

    @property
    def good(self) -> DataFrame:
        return self.staged.where("ok").select(*self.good_columns)

    @property
    def bad(self) -> DataFrame:
        return self.staged.where("NOT ok").select(*self.bad_columns)

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.good, self.bad))

    def stored(self, spark: SparkSession, purpose: str, quarantine: str | None = None) -> DataFrame:
        """The well-formed records, after writing the rejected ones to a quarantine folder.

        All records are read and parsed once and stored together; both kinds come
        from there.  What only rejected records keep is left out of the others.
        """
        columns = [F.col(c) if c in self.good_columns else F.when(~F.col("ok"), F.col(c)).alias(c)
                   for c in dict.fromkeys([*self.good_columns, *self.bad_columns])]
        written = replace(self, staged=materialize(spark, self.staged.select("ok", *columns), purpose))
        write_quarantine(written.bad, quarantine or scratch_path(spark, f"{purpose}-quarantine"))
        return written.good
