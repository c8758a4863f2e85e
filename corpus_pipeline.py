"""From raw documents to shards ready for training.

Each stage takes what the stage before it kept and returns the documents it keeps, with their columns unchanged; the last
one adds each document's shard and place. ``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.decontamination import benchmark_matches
from wipledger.llm.mixing import mix_documents
from wipledger.llm.quality import quality_rules
from wipledger.llm.sharding import shard_documents
from wipledger.llm.shingles import similar_documents
from wipledger.llm.words import documents, stored


MOST_COPIES = 4.0


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "labels.parquet"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules accept."""
    judged = quality_rules(docs.select("doc_id", "text", F.struct("*").alias("doc")), _labels(spark, data_dir))
    # Spark repeats a column's computation in a filter on it, unless the column counts as non-deterministic.
    once = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return judged.select("doc", once.alias("kept")).where("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, repeated rows included. Documents without words all stay.

    Ids may be missing or repeated, so a document is known by a hash of its id and text. Only repeated rows share it.
    """
    rows = docs.select(F.xxhash64("doc_id", F.col("doc_id").isNull(), "text").alias("row"), F.struct("*").alias("doc"))
    groups = similar_documents(rows.select("row", "doc.text"), key="row").where("n_shingles > 0")
    # This table has only narrow rows. Spark knows its size once it is written, and moves the documents only if it is large.
    found = stored(groups.groupBy("row").agg(F.max(F.expr("row <> component_id")).alias("copy"), F.count("*").alias("times"))
                   .where("copy or times > 1"), "copies")
    once = rows.join(found, "row", "left_anti")
    repeated = rows.join(found.where("not copy"), "row", "left_semi").dropDuplicates(["row"])
    return once.union(repeated).select("doc.*")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage that resembles a benchmark item; equal texts are judged alike."""
    items = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    rows = docs.select(F.md5(F.col("text").cast("binary")).alias("row"), F.struct("*").alias("doc"))
    leaks = stored(benchmark_matches(rows.select("row", "doc.text"), items, key="row").select("row").distinct(), "leaks")
    return rows.join(leaks, "row", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of the domains ask for, four times at most.

    The stages before may leave next to nothing of a domain, whose few documents would otherwise be repeated thousands of times.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    mixed = mix_documents(rows, _labels(spark, data_dir), limit=MOST_COPIES).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return shard_documents(docs, 40)


STAGES = [("quality", keep_good), ("near duplicates", keep_one_of_each), ("benchmarks", drop_benchmarks), ("mixing", mix),
          ("sharding", shard)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
