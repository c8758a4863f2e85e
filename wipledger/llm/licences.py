"""Licence scans: which paragraphs of a document name or quote a known licence.

A logistic regression over the notices' words and pairs of neighbouring words gives each paragraph a probability for every licence
family and for none. It learns from short notices, alone and before the openings of corpus paragraphs, and from all ordinary
paragraphs of the corpus, which also set the probability that a family must exceed. Paragraphs with the same words of the notices are
one weighted example. A comparison with the notices confirms each finding. It asks for most of a notice's words, so paragraphs
without any of its rarest ones need no probability.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.words import BLANKS, documents, stored, words

# Usual short notices of each licence family.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("bsd", "Licensed under the 3-Clause BSD License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc0", "Released into the public domain under CC0 1.0 Universal."),
]
FAMILIES = sorted({family for family, _ in NOTICES})
# In the fit, all ordinary paragraphs together weigh as much as this many rows at most, and so do each notice's openings.
ORDINARY = 4_000
OPENINGS = 40
OPENING_WORDS = 8
COVERED = 0.7

PUNCTUATION = "#*$%&|<>,;:!?()[]{}\"'/\\=_"


def _words(text: Column) -> Column:
    """Lower-case words without punctuation; full stops vanish, so "4.0." reads as "40"."""
    return words(F.translate(F.lower(text), PUNCTUATION + ".", " " * len(PUNCTUATION)))


def _gram_list(words_: Column) -> Column:
    """The words and the pairs of neighbours among them."""
    pairs = F.zip_with(words_, F.slice(words_, 2, F.size(words_) + 1), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words_, pairs)


def _grams(paragraphs: DataFrame) -> DataFrame:
    """Add ``_grams``, the words and the pairs of neighbours among ``_words``."""
    return paragraphs.withColumn("_grams", _gram_list(F.col("_words")))


def _telltale(notices: list[list[str]], ordinary: dict[str, float]) -> str:
    """A pattern that finds a word in every text, without full stops, that holds the needed share of a notice's words.

    Such a text lacks few words of the notice, so it has one of any larger choice of them; the choice falls on the rarest.
    """
    chosen = set()
    for notice in map(set, notices):
        lacking = len(notice) - math.ceil(COVERED * len(notice) - 1e-9)
        chosen.update(sorted(notice, key=lambda w: (ordinary.get(w, 0), -len(w), w))[:lacking + 1])
    return "(?<![a-z0-9])(?:" + "|".join(map(re.escape, sorted(chosen))) + ")"


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, paragraph, family, probability, covered), one for each paragraph that names a known licence.

    ``paragraph`` counts the lines of the text from 0, and ``covered`` is the share of the nearest notice's words in it. NULL and empty texts
    have no rows; repeated documents have repeated rows; other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame(NOTICES, "family string, notice string").select("family", _words(F.col("notice")).alias("_words"))
    known = _grams(notices).collect()
    lines = docs.select(key, F.posexplode(F.split(text, "\n")).alias("paragraph", "_text"))
    vocabulary = sorted({g for n in known for g in n["_grams"]})
    count = CountVectorizerModel.from_vocabulary(vocabulary, "_grams", "_features").setBinary(True).setMinTF(1.0)

    # A notice among these would teach the wrong lesson, so paragraphs with the usual words are left to the scan.
    ordinary = (lines.where(~F.lower("_text").rlike("licensed|license|permission|redistribution|cc0"))
                .where(F.col("_text").rlike(f"[^{re.escape(PUNCTUATION + '.' + BLANKS)}]")).select(_words(F.col("_text")).alias("_words")))
    # The classifier only sees which of the notices' words and pairs a text has.
    first = _gram_list(F.slice("_words", 1, OPENING_WORDS))
    opening = F.array_sort(F.array_distinct(F.filter(first, lambda g: g.isin(vocabulary))))
    kinds = stored(count.transform(_grams(ordinary)).groupBy("_features", opening.alias("_opening")).agg(F.count("*").alias("n")),
                   "ordinary-paragraphs")
    plain = kinds.groupBy("_features").agg(F.sum("n").alias("n"))
    total = kinds.agg(F.sum("n")).first()[0] or 0
    weight = lambda most: (F.col("n") * min(1.0, most / max(total, 1))).alias("weight")
    label = (F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family"))).cast("double").alias("label")
    extended = (kinds.groupBy("_opening").agg(F.sum("n").alias("n")).crossJoin(F.broadcast(_grams(notices)))
                .select(F.concat("_grams", "_opening").alias("_grams"), label, weight(OPENINGS)))
    alone = _grams(notices).select("_grams", label, F.lit(1.0).alias("weight"))
    examples = count.transform(alone.union(extended)).select("_features", "label", "weight")
    data = (examples.union(plain.select("_features", F.lit(0.0), weight(ORDINARY)))
            .groupBy("_features", "label").agg(F.sum("weight").alias("weight")).cache())
    model = LogisticRegression(featuresCol="_features", weightCol="weight", probabilityCol="_p", predictionCol="", rawPredictionCol="",
                               family="multinomial", regParam=0.001, maxIter=40).fit(data)
    data.unpersist()
    posterior = lambda df: model.transform(df).withColumn("_p", F.slice(vector_to_array("_p"), 2, len(FAMILIES)))
    # Rounded within its bounds, the threshold follows from a few thousand counts.
    levels = (posterior(plain).groupBy(F.greatest(F.lit(0.5), F.least(F.lit(0.9), F.round(F.array_max("_p"), 4))).alias("level"))
              .agg(F.sum("n").alias("n")))
    threshold = levels.agg(F.expr("percentile(level, 0.999, n)")).first()[0] or 0.5

    shares = plain.select(Summarizer.mean(F.col("_features"), F.col("n").cast("double"))).first()[0] if total else [0.0] * len(vocabulary)
    telltale = _telltale([n["_words"] for n in known], dict(zip(vocabulary, map(float, shares))))
    # Written first, as the optimizer would otherwise compute probabilities ahead of this filter.
    paragraphs = stored(lines.where(F.translate(F.lower("_text"), ".", "").rlike(telltale))
                        .select(key, "paragraph", _words(F.col("_text")).alias("_words")), "licence-paragraphs")
    likely = (posterior(count.transform(_grams(paragraphs))).withColumn("probability", F.array_max("_p")).where(F.col("probability") >= threshold)
              .withColumn("family", F.get(F.array(*map(F.lit, FAMILIES)), F.array_position("_p", F.col("probability")).cast("int") - 1)))
    nearest = notices.groupBy("family").agg(F.collect_list("_words").alias("_notices"))
    share = F.array_max(F.transform("_notices", lambda n: F.size(F.array_intersect(n, F.col("_words"))) / F.size(F.array_distinct(n))))
    return (likely.join(F.broadcast(nearest), "family").withColumn("covered", share).where(F.col("covered") >= COVERED)
            .select(key, "paragraph", "family", F.round("probability", 6).alias("probability"), F.round("covered", 6).alias("covered")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every paragraph of the corpus that names a known licence."""
    return scan_licences(documents(spark, data_dir))
