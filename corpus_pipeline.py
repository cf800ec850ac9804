"""Documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes what the one before kept and is written before the next
starts, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.llm import byte_bpe, mixing, pii, quality_rules, simhash
from staffline.session import materialize, new_run_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    return quality_rules.keep_good(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(spark, docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data replaced by its kind."""
    return pii.redact_documents(spark, docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each source as often as its target weight asks."""
    return mixing.mix_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of texts."""
    return byte_bpe.encode_documents(spark, docs)


STAGES = [("quality rules", quality), ("near duplicates", near_duplicates), ("personal data", personal_data),
          ("mixing", mix), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the last one's result."""
    docs, work = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{number}-{name.replace(' ', '-')}")
    return docs
