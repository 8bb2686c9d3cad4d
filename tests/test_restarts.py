"""A stopped stream job goes on where it was: its final view equals the batch answer over all input."""

from __future__ import annotations

import os
import time

import pytest

from riverbed.plans import  members
from riverbed.plans.common import load
from riverbed.session import scratch_path
from riverbed.streaming.runner import StreamRun


def test_view_of_an_unfinished_trigger_is_ignored(spark):
    from riverbed.streaming.runner import latest_snapshot
    run = StreamRun.fresh(spark, "cut-short")
    for batch in (0, 1):
        spark.createDataFrame([(batch,)], "n int").write.parquet(os.path.join(run.output, f"batch={batch}"))
    os.remove(os.path.join(run.output, "batch=1", "_SUCCESS"))
    assert [r.n for r in latest_snapshot(spark, run, "n int").collect()] == [0]
