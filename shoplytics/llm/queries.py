"""Named results of the text operators over a folder of tables.

Each function takes a `SparkSession` and the folder that holds `documents`,
`labels` and `embeddings` as Parquet, and returns its result for every row.
Tokenizer files come from the folder that the environment variable TOKENIZER_DIR
names, and the pseudonym key from the session setting `spark.shoplytics.key`.
"""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import (
    context_tree,
    conversation_tree,
    inner_products,
    language,
    licenses,
    packing,
    passage_quality,
    pieces,
    pseudonyms,
    quality_rules,
    simhash,
    token_alignment,
)
from shoplytics.llm.language import held_out

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
#: Sites and sections that are known to be wanted or not.
URL_RULES = [
]
#: Scores from here on predict a good text.
GOOD_SCORE = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _key_of_this_process() -> str:
    return secrets.token_hex(32)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key from the session setting `spark.shoplytics.key`.

    It links pseudonyms across runs and restores their values. Without the setting, a
    random key links them within this process, and nobody can restore them later.
    """
    return (spark.conf.get("spark.shoplytics.key", None) or _key_of_this_process()).encode()


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability under a context tree learned from four fifths of them."""
    return context_tree.score_texts(_table(spark, data_dir, "documents"), ~held_out("doc_id", 5, 1))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, and where."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms for its personal data."""
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents"), pseudonym_key(spark))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    filters = language.train(docs.filter(~held_out("doc_id", 3, 1)))
    return language.identify(docs, filters).withColumn("held_out", held_out("doc_id", 3, 1))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2,048."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = passage_quality.train(docs, labels.filter(~held_out("doc_id", 4, 2)))
    good = (F.col("score") >= GOOD_SCORE).cast("int")
    return passage_quality.score(docs, model).withColumns(
        {"held_out": held_out("doc_id", 4, 2), "predicted": good}
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches by inner product for every hundredth embedding."""
    embeddings = _table(spark, data_dir, "embeddings")
    return inner_products.top_inner_products(embeddings, F.col("vec_id") % 100 == 0, k=10)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    return pieces.encode_documents(_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality measurements, failed rules and verdict."""
    return quality_rules.judged(_table(spark, data_dir, "documents"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    files = tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL)
    return token_alignment.align_tokens(_table(spark, data_dir, "documents"), *files)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shared opening of the conversations, its members and what sharing it saves."""
    return conversation_tree.conversation_tree(_table(spark, data_dir, "conversations"))
