"""Recommendations: for every user, the unrated items they would probably rate highest.

A rating is taken as the mean of all ratings, plus what is usual for the item
and for the user, plus the product of a few learned factors of both.  Means of
few ratings are drawn towards zero, so an item with one good rating doesn't
lead every list.  The factors come from Spark's alternating least squares.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.numbering import numbered
from riverbed.plans.common import load, materialize
from riverbed.plans.ratings import ratings_only

#: Learned factors of a user or an item, the weight that keeps them small, and rounds of learning.
FACTORS, PENALTY, ROUNDS = 8, 0.3, 8
#: Ratings at the mean that every user and item is credited with.
USUAL_RATINGS = 5
#: Users and items whose products one task computes, how many ratings of theirs it gets on
#: average at most, and how many products it holds at once.
BLOCK_USERS, BLOCK_ITEMS, BLOCK_RATINGS, PRODUCTS = 1 << 13, 1 << 15, 1 << 22, 1 << 18

log = logging.getLogger(__name__)


class RatingModel(NamedTuple):
    """Vectors of users and items (``number, vector``), whose product is the rating, and the mean."""

    users: DataFrame
    items: DataFrame
    mean: float


class ModelError(NamedTuple):
    """Root mean square errors on held-out ratings: the model's, and that of always saying the mean."""

    model: float
    mean: float


def numbered_ratings(spark: SparkSession, ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mean rating of every user and item (``user, item, rate``), and the numbers of both."""
    pairs = materialize(spark, ratings.groupBy("user_id", "item_id").agg(F.avg("rate").alias("rate")), "rated-pairs")
    names = []
    for name, number in (("user_id", "user"), ("item_id", "item")):
        stored = materialize(spark, pairs.select(name).distinct().withColumn("_at", F.monotonically_increasing_id()), number)
        names.append(materialize(spark, numbered(stored, "_at", number).withColumn(number, F.col(number).cast("int")), number))
    users, items = names
    return materialize(spark, pairs.join(users, "user_id").join(items, "item_id").select("user", "item", "rate"),
                       "numbered-pairs"), users, items


def _usual(pairs: DataFrame, side: str) -> DataFrame:
    """How far the ratings of each user or item usually are from what is left unexplained."""
    return pairs.groupBy(side).agg((F.sum("rest") / (F.count("*") + USUAL_RATINGS)).alias(f"{side}_usual"))


def learn_ratings(pairs: DataFrame) -> RatingModel:
    """Learn from one rating per ``user`` and ``item``, which are numbers; there must be at least one."""
    mean = pairs.agg(F.avg("rate")).first()[0]
    rest = pairs.withColumn("rest", F.col("rate") - mean)
    items = _usual(rest, "item")
    rest = rest.join(items, "item").withColumn("rest", F.col("rest") - F.col("item_usual"))
    users = _usual(rest, "user")
    rest = materialize(pairs.sparkSession, rest.join(users, "user").select(
        "user", "item", (F.col("rest") - F.col("user_usual")).alias("rest")), "unexplained")
    factors = ALS(rank=FACTORS, regParam=PENALTY, maxIter=ROUNDS, seed=7, userCol="user", itemCol="item",
                  ratingCol="rest").fit(rest)
    one = F.lit(1.0)

    def vectors(usual: DataFrame, side: str, learned: DataFrame, *more: Column) -> DataFrame:
        return usual.join(learned, F.col(side) == F.col("id")).select(
            F.col(side).alias("number"), F.concat(F.col("features").cast("array<double>"), F.array(*more)).alias("vector"))

    return RatingModel(vectors(users, "user", factors.userFactors, F.col("user_usual"), one),
                       vectors(items, "item", factors.itemFactors, one, F.col("item_usual") + mean), mean)


def held_out_error(pairs: DataFrame) -> ModelError | None:
    """Learn without a random tenth of the ratings and predict it; null if either part is empty."""
    held = F.pmod(F.xxhash64("user", "item"), F.lit(10)) == 0
    if pairs.where(held).isEmpty() or pairs.where(~held).isEmpty():
        return None
    model = learn_ratings(pairs.where(~held))
    product = F.aggregate(F.zip_with("u", "i", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    guess = F.coalesce(product, F.lit(model.mean))
    errors = (pairs.where(held)
              .join(model.users.select(F.col("number").alias("user"), F.col("vector").alias("u")), "user", "left")
              .join(model.items.select(F.col("number").alias("item"), F.col("vector").alias("i")), "item", "left")
              .agg(*(F.sqrt(F.avg((F.col("rate") - g) ** 2)) for g in (guess, F.lit(model.mean)))).first())
    return ModelError(*errors)


def _best_of_block(k: int):
    """A function that gives the ``k`` best unrated items of one block for each of its users."""

    def best(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("number")
        numbers = items["number"].to_numpy()
        size = min(k, len(items)) if len(users) else 0
        chosen, predicted = np.empty((len(users), size), "int32"), np.empty((len(users), size))
        if size:
            vectors = np.stack(items["vector"]).T
            step = max(1, PRODUCTS // len(items))
            for start in range(0, len(users), step):
                some = users.iloc[start:start + step]
                scores = np.stack(some["vector"]) @ vectors
                for row, rated in zip(scores, some["rated"]):
                    if rated is not None:
                        row[np.searchsorted(numbers, rated)] = -np.inf
                top = np.argpartition(-scores, size - 1, axis=1)[:, :size]
                chosen[start:start + step] = numbers[top]
                predicted[start:start + step] = np.take_along_axis(scores, top, axis=1)
        found = pd.DataFrame({"user": np.repeat(users["number"].to_numpy("int32"), size), "item": chosen.ravel(),
                              "predicted": predicted.ravel()})
        return found[np.isfinite(found["predicted"])]

    return best


def best_unrated(pairs: DataFrame, model: RatingModel, k: int) -> DataFrame:
    """The ``k`` items with the highest predictions for each user among those the user hasn't rated.

    Users and items are cut into blocks, and one task computes the products of
    a pair of blocks.  It returns ``k`` items for each user, from which the best
    of all blocks are taken.  What a user has rated comes along with the user,
    a list for each block of items, so no list is longer than a block.
    """
    n_users, n_items = model.users.count(), model.items.count()
    item_blocks = -(-n_items // BLOCK_ITEMS)
    user_blocks = max(-(-n_users // BLOCK_USERS), -(-pairs.count() // (BLOCK_RATINGS * item_blocks)),
                      pairs.sparkSession.sparkContext.defaultParallelism)
    item_block = F.pmod("item", F.lit(item_blocks)).alias("item_block")
    rated = pairs.groupBy(F.col("user").alias("number"), item_block).agg(F.collect_list("item").alias("rated"))
    users = (model.users.withColumn("user_block", F.pmod("number", F.lit(user_blocks)))
             .withColumn("item_block", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))))
             .join(rated, ["number", "item_block"], "left"))
    items = (model.items.withColumn("item_block", F.pmod("number", F.lit(item_blocks)))
             .withColumn("user_block", F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1)))))
    blocks = ["user_block", "item_block"]
    return (users.groupBy(*blocks).cogroup(items.groupBy(*blocks))
            .applyInPandas(_best_of_block(k), "user int, item int, predicted double"))


def recommend_items(spark: SparkSession, ratings: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, item_id, rank, predicted``: up to ``k`` items for every user of ``ratings``.

    Repeated ratings of an item by one user count as their mean.  Equal
    predictions in a user's list are ordered by item.  A user who has rated everything gets no
    row, and no ratings give no rows.  The model's error on held-out ratings is
    logged beside that of always predicting the mean.
    """
    pairs, users, items = numbered_ratings(spark, ratings)
    if pairs.isEmpty():
        return spark.createDataFrame([], "user_id string, item_id string, rank int, predicted double")
    error = held_out_error(pairs)
    if error:
        log.info("error on held-out ratings: %.4f; of always predicting the mean: %.4f", *error)
    best = best_unrated(pairs, learn_ratings(pairs), k).join(users, "user").join(items, "item")
    order = Window.partitionBy("user_id").orderBy(F.desc("predicted"), "item_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "item_id", "rank", "predicted"))


def run_item_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten items to recommend to every user in ``rating_lines``."""
    return recommend_items(spark, ratings_only(load(spark, base_dir, "rating_lines", ["line"])), k)
