"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the stage before it kept and returns those it keeps, with the
columns of ``documents``; the last one adds where each row goes.  ``run`` writes every stage's
result and reads it again, so a lost executor or a stopped job costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipyard.llm.decontamination import contaminated
from shipyard.llm.language import UNKNOWN, LanguageModel, read_vocabulary, with_language
from shipyard.llm.mixing import mixed_words, word_count
from shipyard.llm.sharding import with_shards
from shipyard.llm.simhash import near_duplicate_components
from shipyard.llm.staging import staged

#: Shards that the corpus is dealt into.
SHARDS = 40


def _row() -> Column:
    """What tells rows apart; rows equal in it are copies of one document row."""
    return F.xxhash64("doc_id", "text", "lang", "source")


def in_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the texts that have a language; those that are null or hold no letter go."""
    model = LanguageModel(docs, read_vocabulary())
    return with_language(docs, model).where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that SimHash fingerprints link."""
    found = near_duplicate_components(docs.select(_row().alias("doc_id"), "text"))
    kept = found.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("__row"))
    return docs.withColumn("__row", _row()).join(kept, "__row", "left_semi").dropDuplicates(["__row", "doc_id"]).drop("__row")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark question, re-parameterised ones too."""
    questions = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = contaminated(docs.select(_row().alias("doc_id"), "text"), questions).select(F.col("doc_id").alias("__row"))
    return docs.withColumn("__row", _row()).join(found, "__row", "left_anti").drop("__row")


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that their sources meet the target weights.

    A document stays as often as the mix passes over it, rounded; one without words stays once.
    """
    sized = docs.select(_row().alias("__row"), "source", word_count(F.col("text")).alias("size"))
    passes = F.when(F.sum("size") > 0, F.round(F.sum("taken") / F.sum("size"))).otherwise(1).cast("int")
    times = mixed_words(sized, [F.col("__row")]).groupBy("__row").agg(passes.alias("__times")).where("__times > 0")
    return docs.withColumn("__row", _row()).join(times, "__row").withColumn("__nth", F.explode(F.sequence(F.lit(1), "__times"))).select(docs.columns)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard and its slot in it, in a reproducible shuffle."""
    return with_shards(docs, SHARDS, [F.col("doc_id"), _row()])


STAGES = [
    ("language identification", in_known_language),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_to_targets),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prepared corpus: documents with row_number, shard and slot."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
