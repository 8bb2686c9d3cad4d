"""From raw documents to training tokens: clean a corpus stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns what the next one works
on.  ``run`` writes every stage's result to the shared checkpoint folder and
reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.decontamination import drop_contaminated
from riverbed.llm.languages import keep_identified
from riverbed.llm.near_duplicates import drop_near_duplicates
from riverbed.llm.pieces import MODEL_FILE, encode_pieces
from riverbed.llm.secrets import mask_secrets
from riverbed.session import scratch_root, table_path


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the known languages."""
    return keep_identified(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials that belong to few owners, and count the characters anew."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of each text under the model in the folder that ``TOKENIZER_DIR`` names."""
    encoded = encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encoded.select("doc_id", "lang", "source", F.size("pieces.ids").alias("n_pieces"), "pieces.ids")


STAGES = [
    ("language", identify),
    ("near_duplicates", deduplicate),
    ("benchmark", decontaminate),
    ("secrets", hide_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = f"{scratch_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
