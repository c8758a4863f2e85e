"""Quality rules: document statistics, and how much likelier trusted text than raw text makes a document's words.

Words and pairs of neighbouring words are hashed into buckets. One pass over the corpus counts each bucket among all
documents and among trusted ones. The mean logarithm of the ratio of the two smoothed frequencies over a
document's words and pairs is its score; documents below a fixed threshold are rejected.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.words import BLANKS, documents, words

BUCKETS = 1 << 16
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Trusted text scores about 0 or above; junk falls far below.
THRESHOLD = -0.1
PRIOR = 2.0


def _next(items: Column, by: int = 1) -> Column:
    """``items`` without its first ``by`` entries."""
    return F.slice(items, by + 1, F.greatest(F.size(items) - by, F.lit(0)))


def _join(left: Column, right: Column) -> Column:
    """Hash each entry of ``left`` with its partner in the shorter list ``right``."""
    return F.zip_with(F.slice(left, 1, F.size(right)), right, lambda a, b: F.xxhash64(a, b))


def _with_grams(docs: DataFrame, text: str) -> DataFrame:
    """Add the hashed words (_h), pairs of neighbouring words (_pairs), and both together (_grams)."""
    return (docs.withColumn("_h", F.transform(words(F.col(text)), lambda w: F.xxhash64(w)))
            .withColumn("_pairs", _join(F.col("_h"), _next(F.col("_h"))))
            .withColumn("_grams", F.concat("_h", "_pairs")))


def _repeats(windows: Column) -> Column:
    """Hash and place of each window, sorted; an empty list if no window occurs twice."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), placed).otherwise(F.array().cast("array<struct<h:bigint,at:int>>"))


def _repeated_words(placed: Column) -> Column:
    """How many words lie in a 3-word window that occurs more than once, given the sorted windows."""
    twice = F.zip_with(placed, _next(placed), lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
    places = F.array_sort(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))
    # A window adds the words from the end of the window before it, three at most.
    covered = F.aggregate(places, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                          lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(p - s["last"], F.lit(3))).alias("n")),
                          lambda s: s["n"])
    return covered.cast("long")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the hashed words and pairs (_grams).

    A NULL or empty text has no words, and every count is 0.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    return (_with_grams(docs, text)
            .withColumn("_lines", lines)
            .withColumn("_windows", _join(F.col("_pairs"), _next(F.col("_h"), 2)))
            .withColumn("_placed", _repeats(F.col("_windows")))
            .withColumn("n_words", F.size("_h").cast("long"))
            .withColumn("word_chars", F.length(F.translate(body, BLANKS, "")).cast("long"))
            .withColumn("n_symbols", (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", _repeated_words(F.col("_placed")))
            .drop("_lines", "_windows", "_placed", "_pairs", "_h"))


def log_ratios(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> list[float]:
    """For each bucket, the log ratio of its share in trusted documents to its share in all documents.

    Trusted documents are those that ``labels`` marks quality 1 and not toxic. Every document counts. The result has
    one number for each of the fixed number of buckets, whatever the size of the corpus.
    """
    trusted = (labels.where((F.col("quality") == 1) & (F.coalesce(F.col("toxic"), F.lit(0)) == 0))
               .select(F.col(key).alias("_trusted")).distinct().hint("merge"))
    marked = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
              .join(trusted, F.col("_key") == F.col("_trusted"), "left"))
    # explode() would add a filter that computes the grams a second time.
    grams = _with_grams(marked, "_text").select("_trusted", F.explode_outer("_grams").alias("gram"))
    counts = (grams.groupBy(F.pmod("gram", F.lit(BUCKETS)).cast("int").alias("bucket"))
              .agg(F.count("gram").alias("n"), F.count(F.when(F.col("_trusted").isNotNull(), F.col("gram"))).alias("good"))
              .where("bucket is not null").collect())
    n_all, n_good = sum(r["n"] for r in counts), sum(r["good"] for r in counts)
    ratios = [0.0] * BUCKETS
    if n_good:
        # The raw share is the prior of the trusted one: a bucket with few entries stays near 0.
        for r in counts:
            expected = r["n"] * n_good / n_all
            ratios[r["bucket"]] = math.log((r["good"] + PRIOR) / (expected + PRIOR))
    return ratios


def quality_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """Add the statistics, ``base_failed``, ``score`` and ``kept`` to every document.

    A document fails the base rules with fewer than 50 words, or if more than half of its words lie in repeated 3-word
    windows; so NULL and empty texts fail. All others are kept if their score reaches ``threshold``. Without
    trusted documents every score is 0. Repeated rows are judged alike. Columns of ``docs`` with the name of an added
    one are replaced.
    """
    ratios = ",".join(f"{x:.3f}" for x in log_ratios(docs, labels, key, text))
    weights = F.expr(f"cast(split('{ratios}', ',') as array<double>)")
    total = F.aggregate("_grams", F.lit(0.0), lambda s, p: s + F.get(weights, F.pmod(p, F.lit(BUCKETS)).cast("int")))
    return (with_statistics(docs, text)
            .withColumn("score", F.round(total / F.greatest(F.size("_grams"), F.lit(1)), 6))
            .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
            .drop("_grams"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, score and verdict for every document, without its text."""
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet"))
    docs = documents(spark, data_dir).select("doc_id", "text")
    return quality_rules(docs, labels).drop("text")
