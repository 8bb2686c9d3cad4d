"""Numbers without gaps for the rows of a table of any size."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered(stored: DataFrame, at: str, into: str) -> DataFrame:
    """Replace ``at``, a stored :func:`monotonically_increasing_id`, by numbers from 1 without gaps.

    The upper bits of such an id name the task that made it, the lower 33 the
    row within the task.  So only one count per task is brought together, and
    no task sees all rows.  The ids must be stored, because computing them anew
    can give others.
    """
    part = F.shiftright(at, 33)
    sizes = sorted(stored.groupBy(part.alias("part")).count().collect())
    before = accumulate((size for _, size in sizes), initial=0)
    offsets = stored.sparkSession.createDataFrame(
        [(number, first) for (number, _), first in zip(sizes, before)], "_part long, _before long")
    place = F.col(at).bitwiseAND((1 << 33) - 1)
    return (stored.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn(into, F.col("_before") + place + 1).drop("_part", "_before", at))
