"""Turn raw documents into packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a table that is written before the next stage reads it.
All stages but the last return the columns of ``docs``. Documents without an id can't be told apart where
documents are compared with each other, so the stage for near copies keeps them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.llm.decontamination import is_contaminated, mark_passages
from tradescope.llm.near_duplicates import near_duplicate_classes
from tradescope.llm.packing import pack_documents
from tradescope.llm.quality import KEEP_FROM, score_quality, train_quality
from tradescope.llm.secrets import labelled_tokens, mask_secrets, train_ratio
from tradescope.llm.tokens import read_definition
from tradescope.session import stored
from tradescope.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    network = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, network, "_quality").where(F.col("_quality") >= KEEP_FROM).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Ids may be used again for other texts, so documents are told apart by id and text.
    """
    named = docs.where("doc_id is not null").withColumn("_name", F.xxhash64("doc_id", "text"))
    classes = near_duplicate_classes(named.select(F.col("_name").alias("doc_id"), "text")).toDF("_name", "_class")
    first = F.min(F.struct("doc_id", "_name"))
    kept = stored(named.select("doc_id", "_name").join(classes.distinct(), "_name").groupBy("_class").agg(
        first.alias("first")).select("first._name"), "kept")
    return named.join(kept, "_name").dropDuplicates(["_name"]).select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from benchmark items."""
    clean = mark_passages(docs, read_table(spark, sf_dir, "benchmark")).where(~is_contaminated())
    return clean.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts by a mask; ``n_chars`` follows the new text."""
    masked = mask_secrets(docs, train_ratio(labelled_tokens(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of at most 2048 tokens."""
    return pack_documents(docs, read_definition(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
