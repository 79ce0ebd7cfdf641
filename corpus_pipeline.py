"""Prepares a corpus for training: drops toxic documents and near copies, cuts passages that repeat
across documents, and packs what is left into sequences.

Each stage takes the documents its predecessor kept and is written as Parquet before the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.llm.components import saved
from flowtally.llm.near_texts import near_text_groups
from flowtally.llm.packing import pack_texts
from flowtally.llm.repeated_passages import cut_repeats
from flowtally.llm.toxicity import drop_toxic, learn_lexicon


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled ones don't show to be toxic."""
    return drop_toxic(docs, learn_lexicon(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def by_id(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row for each doc_id, and all rows without one.

    Of several rows with the same id the one whose text sorts last stays, a null text only if there
    is no other.
    """
    named, nameless = docs.where("doc_id is not null"), docs.where("doc_id is null")
    if not named.groupBy("doc_id").count().where("count > 1").isEmpty():
        others = [c for c in docs.columns if c not in ("doc_id", "text")]
        last = named.groupBy("doc_id").agg(F.max(F.struct("text", *others)).alias("last"))
        named = saved(last.select("doc_id", "last.*").select(docs.columns), "corpus-ids")
    return named, nameless


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; every one without an id."""
    named, nameless = by_id(docs)
    kept = near_text_groups(named).where("doc_id = component_id").select("doc_id")
    return named.join(kept, "doc_id", "left_semi").union(nameless)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, without the passages that one with a smaller id has; whole if it has no id."""
    named, nameless = by_id(docs)
    joined = named.drop("text", "n_chars").join(cut_repeats(named), "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return joined.select(docs.columns).union(nameless)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to `documents` one after the other; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
