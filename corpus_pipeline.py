"""Prepares a document table for language-model training.

Five stages run one after another, each over all that the one before kept:
texts without letters or in no language of the corpus go, then texts that fail the
quality rules; one document of each group of near copies stays; personal data gets
pseudonyms; and what is left is packed into training sequences. All columns of the
table are kept up to the last stage, whatever their names, and so are repeated rows that
the near-copy stage doesn't see as copies. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import language, packing, pseudonyms, quality_rules, simhash
from shoplytics.llm.queries import BYTE_TOKENIZER, pseudonym_key, tokenizer_file
from shoplytics.sources.storage import cut_lineage, drop_cut


def _whole(docs: DataFrame) -> DataFrame:
    """`docs` with each row also in a column of its own, which judging carries along unread."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))


def _apart(docs: DataFrame) -> DataFrame:
    """`docs` with its text beside a column of its own that holds all others."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_row"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus has.

    Null and letterless texts go, and so do texts that share no n-gram with any of its languages.
    """
    found = language.identify(_whole(docs), language.train(docs), carry=["_row"])
    return found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") > 0)).select("_row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy; null and empty texts don't."""
    return quality_rules.judged(_whole(docs), carry=["_row"]).filter("kept").select("_row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id, null ids last.

    Ids may repeat or be null, so rows are told apart by a number of their own. Null and
    empty texts are copies of each other.
    """
    numbered = cut_lineage(_apart(docs).withColumn("_number", F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("_number").alias("number"))
    groups = simhash.near_duplicates(
        numbered.select(place.alias("_place"), "text"), shingle_words=3, max_bits=2, id_col="_place"
    )
    first = groups.filter(F.col("_place.number") == F.col("component_id.number")).select(
        F.col("_place.number").alias("_number")
    )
    kept = numbered.join(first, "_number", "left_semi")
    return kept.select(*[F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns])


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data. Null texts stay null, and all rows stay."""
    replaced = pseudonyms.pseudonymise(_apart(docs), pseudonym_key(spark), carry=["_row"])
    made = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return replaced.select(*[made.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of 2,048 tokens; null and empty texts are an end mark."""
    return packing.pack_documents(docs, tokenizer_file(BYTE_TOKENIZER))


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_copies", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`.

    Each result is written before the next stage reads it, and removed once that stage is done.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name)
        if before is not None:
            drop_cut(before)
        before = docs
    return docs
