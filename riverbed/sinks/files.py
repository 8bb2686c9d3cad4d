"""File sinks: text pairs, headerless CSV and quarantines of rejected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_pairs_text(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write a ``(key,value)`` text line per row, from the executors; nulls are left empty."""
    written = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (key, value)]
    (df.select(F.concat(F.lit("("), written[0], F.lit(","), written[1], F.lit(")")).alias("value"))
     .write.mode("overwrite").text(path))


def write_csv(df: DataFrame, path: str, round_cols: dict[str, int] | None = None) -> None:
    """Write a headerless CSV; ``round_cols`` maps columns to decimal places."""
    out = df
    for c, places in (round_cols or {}).items():
        out = out.withColumn(c, F.round(F.col(c), places))
    out.write.mode("overwrite").option("header", "false").csv(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Write rejected records, with their identifiers, as Parquet for inspection."""
    rejected.write.mode("overwrite").parquet(path)
