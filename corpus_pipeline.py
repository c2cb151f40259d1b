"""From raw documents to shuffled training shards.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before kept, and the folder with the other tables; its result is written before the
next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import without_benchmark
from ledgerflow.llm.mixing import mixed_sample
from ledgerflow.llm.near_duplicates import without_near_duplicates
from ledgerflow.llm.quality import CUT, score_quality, train_quality
from ledgerflow.llm.sharding import with_shards
from ledgerflow.llm.tables import corpus_table
from ledgerflow.operators.work_tables import written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = train_quality(docs, corpus_table(spark, folder, "labels"))
    return score_quality(docs, model).where(F.col("quality_score") >= CUT).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, corpus_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target weights."""
    return mixed_sample(docs).select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents, each with its shard and its slot in the shard."""
    return with_shards(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
