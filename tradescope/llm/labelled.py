"""A bounded sample of labelled documents for training small classifiers on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id's text modulo ``divisor``; splits documents into fixed folds."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(divisor))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> pd.DataFrame:
    """About ``most`` texts with their labels (columns text and label), picked by a hash of the id.

    Each label gets an equal part of them, or all its rows where it has fewer.

    Labels are a few classes. Only rows of ``labels`` that are ``usable`` and have a label count; documents with several labels,
    and documents whose text is null, are left out. The texts are whole.
    """
    known = (labels.where(usable & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col("doc_id").cast("long").alias("_id"))
             .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("_other"))
             .where("label = _other").select("_id", "label"))
    counts = known.groupBy("label").count().limit(100).collect()
    chance = F.lit(0)
    for row in counts:
        chance = F.when(F.col("label") == row["label"], int(1e9 * most / len(counts) / row["count"])).otherwise(chance)
    picked = known.where(F.pmod(F.xxhash64("_id", F.lit("sample")), F.lit(1_000_000_000)) < chance)
    texts = docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").cast("string").alias("text"))
    return (texts.join(F.broadcast(picked), "_id").where(F.col("text").isNotNull())
            .orderBy("_id").select("text", "label").toPandas())
