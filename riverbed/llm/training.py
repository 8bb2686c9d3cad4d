"""Bounded training samples and calibration shared by the text classifiers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: str, parts: int, part: int) -> F.Column:
    """True for one of ``parts`` fixed shares of the ids, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def sampled(labelled: DataFrame, label: str, rows: int) -> pd.DataFrame:
    """At most ``rows`` labelled rows, chosen by a hash of all their columns.

    Each label gets about an equal share, or all its rows if it has fewer, so a
    label that is rare in the table is still learned.  Beyond ``rows`` labels
    the rest is left out.
    """
    counts = labelled.groupBy(label).count().orderBy(F.desc("count"), label).limit(rows).collect()
    place = F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_000))
    wanted = F.lit(False)
    for value, count in counts:
        wanted |= (F.col(label) == value) & (place < int(0.9 * 1_000_000 * rows / len(counts) / count) + 1)
    return labelled.where(wanted).limit(rows).toPandas()


def softmax(scores: np.ndarray) -> np.ndarray:
    """Each row's scores as probabilities."""
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The factor on ``scores`` under which unseen labels are likeliest."""
    if not len(labels):
        return 1.0
    factors = np.geomspace(0.05, 3, 61)
    losses = [-np.log(softmax(scores * f)[np.arange(len(labels)), labels] + 1e-12).mean() for f in factors]
    return float(factors[int(np.argmin(losses))])
