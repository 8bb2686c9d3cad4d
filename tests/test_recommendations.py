"""Recommendations: better than the mean, complete, ranked, and never of what a user has rated."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riverbed.plans import recommendations
from riverbed.plans.ratings import ratings_only


def test_recommended_items_are_unrated_and_liked(spark, data_root):
    ratings = ratings_only(spark.read.parquet(os.path.join(data_root, "sf0.01", "rating_lines.parquet")))
    pairs, _, _ = recommendations.numbered_ratings(spark, ratings)
    error = recommendations.held_out_error(pairs)
    assert error.model < error.mean
    found = recommendations.recommend_items(spark, ratings).toPandas()
    rated = ratings.toPandas()
    seen = rated.groupby("user_id")["item_id"].agg(set)
    n_items = rated["item_id"].nunique()
    lists = found.sort_values("rank").groupby("user_id")
    assert lists["rank"].agg(list).map(lambda r: r == list(range(1, len(r) + 1))).all()
    assert lists["predicted"].agg(lambda p: p.is_monotonic_decreasing).all()
    sizes = lists["item_id"].nunique().reindex(seen.index, fill_value=0)
    assert (sizes == seen.map(lambda items: min(10, n_items - len(items)))).all()
    assert not any(item in seen[user] for user, item in zip(found["user_id"], found["item_id"]))
    liked = found["item_id"].map(rated.groupby("item_id")["rate"].mean())
    assert liked.mean() > rated["rate"].mean()


def test_blocks_give_the_best_of_all_products(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BLOCK_ITEMS", 7)
    rng = np.random.default_rng(5)
    users, items = rng.normal(size=(9, 3)), rng.normal(size=(30, 3))
    rated = {(u, i) for u in range(9) for i in range(30) if (u * i) % 4 == 1 or u == 8}
    pairs = spark.createDataFrame([(u, i, 3.0) for u, i in rated], "user int, item int, rate double")
    model = recommendations.RatingModel(*(spark.createDataFrame(
        [(n, v.tolist()) for n, v in enumerate(side)], "number int, vector array<double>") for side in (users, items)), 3.0)
    found = recommendations.best_unrated(pairs, model, 4).groupBy("user").agg(
        F.slice(F.reverse(F.array_sort(F.collect_list(F.struct("predicted", "item")))), 1, 4).alias("best")).collect()
    products = users @ items.T
    for row in found:
        free = sorted((i for i in range(30) if (row.user, i) not in rated), key=lambda i: -products[row.user, i])
        assert [b.item for b in row.best] == free[:4]
        assert [b.predicted for b in row.best] == pytest.approx([products[row.user, i] for i in free[:4]])
    assert {row.user for row in found} == set(range(8))


def test_a_block_holds_few_products_at_once():
    rng = np.random.default_rng(5)
    users, items = (pd.DataFrame({"number": np.arange(n), "vector": list(rng.normal(size=(n, 10)))}) for n in (500, 20_000))
    users["rated"] = None
    tracemalloc.start()
    found = recommendations._best_of_block(10)(users, items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 5000
    assert peak < 30_000_000  # all products together take 80 MB


def test_no_ratings_and_a_single_one(spark):
    one = spark.createDataFrame([("u", "i", 4.0)], "user_id string, item_id string, rate double")
    assert recommendations.recommend_items(spark, one).collect() == []
    assert recommendations.recommend_items(spark, one.limit(0)).collect() == []
