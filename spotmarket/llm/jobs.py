"""Jobs of ``(spark, folder)`` over a folder of training-data tables.

The folder holds ``documents.parquet``, ``pages.parquet``,
``embeddings.parquet`` and ``labels.parquet``. Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotmarket.llm import hard_negatives, html_text, inner_products, merkle, packing, personal_data, quality_rules, repeats, sharding, shingle_join, token_files, unigram, weak_labels
from spotmarket.llm.batches import bound_batches
from spotmarket.session import work_root

SEQUENCE_LENGTH = 2048
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return bound_batches(spark).read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), SEQUENCE_LENGTH)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with as many documents in each of 24 shards."""
    dealt = sharding.shard_documents(_table(spark, folder, "documents"), SHARDS)
    return dealt.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids into keyed binary files and read every document back."""
    docs = _table(spark, folder, "documents")
    files = token_files.new_folder(work_root(spark))
    token_files.write_shards(docs, files, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_documents(docs, files)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 0.75 or more on five-word shingles."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"))


def weak_label_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document by a classifier trained without labels."""
    docs = _table(spark, folder, "documents")
    return weak_labels.classify(docs, weak_labels.fit_weak_labels(docs))


def unigram_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them."""
    return unigram.encode_documents(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in every document."""
    docs = _table(spark, folder, "documents")
    return personal_data.find_personal_data(docs, personal_data.train_tagger(docs))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document by fixed rules and a model of labelled documents."""
    docs = _table(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.fit_quality(docs, _table(spark, folder, "labels")))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product with every fiftieth one."""
    return inner_products.top_products(_table(spark, folder, "embeddings"), F.col("key") % 50 == 0)


def tamper_report(spark: SparkSession, folder: str) -> DataFrame:
    """Commit to all documents and find out which rows of a copy were altered.

    The copy has lower-case texts where 5 divides the checksum of the document's id.
    """
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    copy = {"text": F.when(altered, lowered).otherwise(F.col("text"))}
    return merkle.manifest(_table(spark, folder, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], copy)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; every seventh label is taken to be wrong by one."""
    vectors = _table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", label), F.col("key") % 100 == 0)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more that an earlier one has."""
    cleaned = repeats.remove_repeats(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
