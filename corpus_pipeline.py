"""Preparing a text corpus for training, stage by stage.

``STAGES`` names the stages in order. Each takes the session, the documents
that its predecessor left and the folder of input tables, and returns the
documents it keeps; the last returns their places in training sequences.
``run`` writes every stage's result before the next one reads it, so a
lost executor never sends the work back beyond the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spotmarket.llm import packing, personal_data, quality_rules, shingle_join, weak_labels
from spotmarket.llm.batches import bound_batches
from spotmarket.session import new_work_dir

SEQUENCE_LENGTH = 2048


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the model trained on labelled documents."""
    labels = bound_batches(spark).read.parquet(f"{sf_dir}/labels.parquet")
    return quality_rules.keep_good(docs, quality_rules.fit_quality(docs, labels))


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier trained on heuristic votes takes for bad."""
    bound_batches(spark)
    return weak_labels.keep_good(docs, weak_labels.fit_weak_labels(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    bound_batches(spark)
    return shingle_join.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    bound_batches(spark)
    return personal_data.mask_personal_data(docs, personal_data.train_tagger(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    bound_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), SEQUENCE_LENGTH)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
