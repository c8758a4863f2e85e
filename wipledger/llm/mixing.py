"""Mixing documents to target weights of domains that no document belongs to entirely.

A classifier trained on the labelled documents gives every document a probability for each domain. Each document then gets a
rate, how often it should be used: the rates start at 1 and follow the gradient of the squared gap between the
domains' expected words and their targets, and are set to 0 where a step would make them negative. Every step sums
over all documents and sends one number for each domain, or pair of domains, to the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.words import documents, stored, words

DOMAINS = ("good", "poor", "toxic")
TARGETS = (0.97, 0.025, 0.005)
# The classifier learns from this many labelled documents at most.
LABELLED = 10_000
FEATURES = 1 << 16


def _hashed(df: DataFrame) -> DataFrame:
    """Add ``_features``, which of the hashed ``_words`` occur."""
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_words", outputCol="_features").transform(df)


def domain_of(labels: DataFrame) -> Column:
    """The index in DOMAINS that a row of labels stands for."""
    return F.when(labels["toxic"] == 1, 2.0).when(labels["quality"] == 1, 0.0).when(labels["quality"] == 0, 1.0)


def fit_domains(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> LogisticRegressionModel | None:
    """Train on a random sample of bounded size; None if no document is labelled."""
    known = (labels.select(F.col(key).alias("_id"), domain_of(labels).alias("label")).where("_id is not null and label is not null")
             .groupBy("_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("_id")).limit(LABELLED))
    # At most LABELLED pairs of numbers are broadcast.
    rows = docs.join(F.broadcast(known), F.col(key) == F.col("_id")).select(words(F.lower(text)).alias("_words"), "label")
    data = _hashed(rows).select("_features", "label").repartition(4).cache()
    try:
        if data.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(featuresCol="_features", family="multinomial", regParam=0.003, maxIter=40).fit(data)
    finally:
        data.unpersist()


def with_posteriors(docs: DataFrame, model: LogisticRegressionModel | None, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``posterior``, a probability for each domain."""
    found = docs.withColumn("_words", words(F.lower(text))).withColumn("n_words", F.size("_words").cast("long"))
    if model is None:
        return found.withColumn("posterior", F.array(*[F.lit(1 / len(DOMAINS))] * len(DOMAINS))).drop("_words")
    model = model.copy().setFeaturesCol("_features").setProbabilityCol("_p").setPredictionCol("").setRawPredictionCol("")
    scored = model.transform(_hashed(found)).withColumn("posterior", vector_to_array("_p"))
    missing = [F.lit(0.0)] * (len(DOMAINS) - model.numClasses)
    return scored.withColumn("posterior", F.concat("posterior", F.array(*missing)) if missing else F.col("posterior")).drop(
        "_words", "_features", "_p")


def fit_rates(scored: DataFrame, targets: tuple[float, ...], total: float | None = None, limit: float | None = None,
              tolerance: float = 1e-3, most_steps: int = 30) -> Column:
    """The rate of a document as an expression of its ``posterior``.

    Rates are fitted so that ``total`` words, by default as many as there are, divide among the domains as ``targets`` do. So a scarce
    domain is repeated; with a ``limit``, no rate exceeds it, and the words come as near to the targets as it allows. Steps end
    once every domain is within ``tolerance`` of the total, or after ``most_steps``, when targets can't be met.
    """
    k, start = len(targets), min(1.0, limit or 1.0)
    steps, goal, best, size = [], None, None, 1.0
    for _ in range(most_steps):
        words_, now, curvature = _expected(scored, start, steps, limit, k)
        if goal is None:
            goal = np.array(targets) / sum(targets) * (words_ if total is None else total)
            if limit:  # a domain can't have more words than all of its documents at the limit
                goal = np.minimum(goal, now / start * limit)
        gap = goal - now
        if best is None or gap @ gap < best[0]:
            best = (gap @ gap, steps)
        elif limit:
            # Steps into the limit can overshoot, so the next try is shorter and starts from the best rates so far.
            size /= 4
            if size < 1e-3:
                break
            steps = [*best[1], size * step]
            continue
        if np.abs(gap).max() <= tolerance * max(goal.sum(), 1):
            break
        # Scaling the gradient by the curvature among documents still in use makes few steps suffice.
        step, size = np.linalg.solve(curvature + np.eye(k) * (1e-9 * np.trace(curvature) + 1e-9), gap), 1.0
        steps = [*steps, step]
    rate, p = F.lit(start), [F.get("posterior", F.lit(i)) for i in range(k)]
    for step in best[1]:
        rate = F.greatest(F.lit(0.0), rate + sum((F.lit(float(x)) * y for x, y in zip(step, p)), F.lit(0.0)))
        rate = F.least(F.lit(float(limit)), rate) if limit else rate
    return rate


def _expected(scored: DataFrame, start: float, steps: list[np.ndarray], limit: float | None, k: int) -> tuple[float, np.ndarray, np.ndarray]:
    """All words, the words that each domain can expect after the steps, and how they respond to a further step."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + k + k * k)
        for b in batches:
            n, p = b.column(0).to_numpy().astype(float), b.column(1).flatten().to_numpy().reshape(-1, k)
            rate = np.full(len(n), start)
            for step in steps:
                rate = np.clip(rate + p @ step, 0.0, limit)
            free = np.where((rate > 0) & (rate < (limit or np.inf)), n, 0.0)
            total += np.concatenate([[n.sum()], (n * rate) @ p, ((p * free[:, None]).T @ p).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    parts = scored.select("n_words", "posterior").mapInArrow(add, "at long, value double")
    sums = np.zeros(1 + k + k * k)
    for at, value in parts.groupBy("at").agg(F.sum("value")).collect():
        sums[at] = value
    return sums[0], sums[1:k + 1], sums[k + 1:].reshape(k, k)


def mix_documents(docs: DataFrame, labels: DataFrame, targets: tuple[float, ...] = TARGETS, key: str = "doc_id",
                  text: str = "text", total: float | None = None, limit: float | None = None) -> DataFrame:
    """Add ``n_words``, ``posterior``, ``rate`` and ``copies``, a whole number that equals the rate on average.

    The rate is rounded up or down by a hash of the document, so a document gets the same copies each time, and of many documents with
    equal rates the right share is kept. Documents with equal posteriors get equal rates, so repeated rows do. NULL and empty
    texts weigh nothing and still get a rate. Without labels of two domains all rates are 1. ``total`` and ``limit`` are those of
    ``fit_rates``. Columns of ``docs`` with the name of an added one are replaced.
    """
    model = fit_domains(docs, labels, key, text)
    draw = F.pmod(F.xxhash64(F.lit("copies"), key, text), F.lit(1 << 32)) / float(1 << 32)
    scored = stored(with_posteriors(docs.withColumn("_draw", draw), model, text), "mixing")
    rate = fit_rates(scored, targets, total, limit) if model else F.lit(1.0)
    return scored.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + F.col("_draw")).cast("int")).drop("_draw")


def domain_shares(mixed: DataFrame, targets: tuple[float, ...] = TARGETS) -> DataFrame:
    """Rows (domain, target, present, rated, copied): each domain's target beside its share of words before and after mixing."""
    expected = [F.sum(F.col("n_words") * F.get("posterior", F.lit(i)) * w) for w in (F.lit(1), F.col("rate"), F.col("copies"))
                for i in range(len(targets))]
    sums = np.array([x or 0.0 for x in mixed.agg(*expected).first()]).reshape(3, -1)
    shares = (sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)).T.tolist()
    rows = [(d, t / sum(targets), *s) for d, t, s in zip(DOMAINS, targets, shares)]
    return mixed.sparkSession.createDataFrame(rows, "domain string, target double, present double, rated double, copied double")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain probabilities and rate of every document."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    mixed = mix_documents(documents(spark, data_dir).select("doc_id", "text"), labels)
    return mixed.select("doc_id", "n_words", *[F.get("posterior", F.lit(i)).alias(f"p_{d}") for i, d in enumerate(DOMAINS)],
                        "rate", "copies")
