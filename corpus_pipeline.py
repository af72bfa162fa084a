"""Preparing a training corpus: from raw documents to token ids.

Each stage takes the documents that the stage before it kept, reads them from Parquet, and
returns documents with the same columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import bpe, decontaminate, jaccard, language, passages
from pitwall.llm.samples import free_name
from pitwall.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told, and name the language of those without one."""
    judged = language.identify(docs, language.fit_dictionaries(docs))
    named = judged.where("NOT lang_rejected").withColumn("lang", F.coalesce("lang", "lang_pred"))
    return named.select(*docs.columns)


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and its name: a hash of id and text that tells documents apart whose id is NULL or repeated."""
    name = free_name(docs, "row_key")
    return docs.withColumn(name, F.xxhash64("doc_id", "text")), name


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, NULL being the largest."""
    keyed, key = with_row_key(docs)
    groups = jaccard.near_duplicate_groups(keyed, key=key).select(key, "component_id").distinct()
    place = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    members = keyed.select(key, place.alias("place")).distinct().join(groups, key)
    kept = members.groupBy("component_id").agg(F.min("place").alias("least")).select(f"least.{key}")
    return keyed.join(kept, key, "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has; documents that lose every word go."""
    cut = passages.remove_repeats(docs).where("n_removed < n_words OR n_removed = 0")
    length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast("long")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed, key = with_row_key(docs)
    leaks = decontaminate.find_items(keyed, spark.read.parquet(f"{root}/benchmark.parquet"), key=key)
    return keyed.join(leaks.select(key).distinct(), key, "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, bpe.default_vocabulary(), with_ids=True)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark items", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents`` in folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
