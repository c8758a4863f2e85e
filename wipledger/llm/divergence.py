"""Source divergence audit: how far the word use of each source departs from that of the other sources of its language.

Only terms that enough documents of a language contain are compared. They are found by prefix refinement: documents are counted for
the first bytes of their terms, prefixes in too few documents leave, and those that stay are extended, until every kept
prefix is a complete term. A term can't be in more documents than its prefix, so nothing is lost. The long tail of rare
terms thus leaves early and is never counted by source.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.words import documents, stored

# Terms are runs of letters A to Z and characters beyond ASCII; all other bytes part them, and A to Z count as lower case.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
MIN_DOCUMENTS = 10
FIRST_BYTES = 8
# Kept prefixes are marked in a table of this many bits, whatever their number. Places that several prefixes share only cost time.
MARKS = 1 << 24
# A task passes its counts on once it holds this many terms.
HELD = 1_000_000
SCALE = 1_000_000_000
# Occurrences below this many, times SCALE, fit in a long; more of them need slower decimals.
FITS = 9_000_000_000
TOP_TERMS = 10


def _counts(docs: DataFrame, start: int, stop: int, marks: bytes | None) -> DataFrame:
    """Documents and occurrences of the terms of more than ``start`` bytes whose first ``start`` bytes are marked.

    Terms of up to ``stop`` bytes are complete: ``docs`` and, in ``counts``, their occurrences by source. Longer ones count with
    their first ``stop`` bytes in ``open``. What is in too few documents is still there.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        within: dict[tuple[str, str], tuple[Counter, Counter]] = {}  # of a source: documents and occurrences of each term
        longer: dict[str, Counter] = {}  # of a language: documents of each prefix

        def marked(lang: str, terms: Counter) -> list[bytes]:
            if marks is None:
                return [t for t in terms if len(t) <= stop]
            seed = crc32(lang.encode() + b"\0")
            places = ((t, crc32(t[:start], seed) % MARKS) for t in terms if start < len(t) <= stop)
            return [t for t, place in places if marks[place >> 3] >> (place & 7) & 1]

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (found, times) in within.items():
                terms = marked(lang, found)
                yield rows(lang, source, terms, [found[t] for t in terms], [times[t] for t in terms])
            for lang, found in longer.items():
                terms = marked(lang, found)
                yield rows(lang, None, terms, [found[t] for t in terms], [0] * len(terms))
            within.clear()
            longer.clear()

        def rows(lang: str, source: str | None, terms: list[bytes], found: list[int], times: list[int]) -> pa.RecordBatch:
            same = lambda x: pa.array([x], pa.string()).take(pa.array(np.zeros(len(terms), dtype=np.int64)))
            return pa.RecordBatch.from_arrays([same(lang), same(source), pa.array(terms, pa.binary()), pa.array(found, pa.int64()),
                                               pa.array(times, pa.int64())], names=["lang", "source", "term", "docs", "n"])

        held = 0
        for b in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in b.columns)):
                terms = text.encode().translate(TERM_BYTES).split()
                if start:
                    terms = [t for t in terms if len(t) > start]
                different = set(terms)
                found, times = within.setdefault((lang, source), (Counter(), Counter()))
                prefixes = longer.setdefault(lang, Counter())
                held -= len(found) + len(prefixes)
                found.update(different)
                times.update(terms)
                prefixes.update({t[:stop] for t in different if len(t) > stop})
                held += len(found) + len(prefixes)
                if held >= HELD:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    found = docs.mapInArrow(count, "lang string, source string, term binary, docs long, n long")
    # The tasks have summed up already, so rows move at once, and both steps of summing happen where a term's rows meet.
    return (found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))
            .groupBy("lang", "term").agg(
                F.sum(F.when(F.col("source").isNull(), F.col("docs"))).alias("open"),
                F.sum(F.when(F.col("source").isNotNull(), F.col("docs"))).alias("docs"),
                F.collect_list(F.when(F.col("source").isNotNull(), F.struct("source", "n"))).alias("counts")))


def _marks(prefixes: DataFrame) -> bytes | None:
    """The table of marked prefixes; None without any. At most one row for every 64 bits of it comes to the driver."""
    place = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), F.col("term"))) % MARKS
    words = (prefixes.select(place.alias("place")).groupBy(F.expr("cast(place div 64 as int)").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow())
    if not words.num_rows:
        return None
    table = np.zeros(MARKS // 64, dtype="<i8")
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table.tobytes()


def frequent_terms(docs: DataFrame, least: int = MIN_DOCUMENTS) -> DataFrame:
    """Rows (lang, term, counts) of all terms that at least ``least`` documents of their language contain.

    ``counts`` has a (source, n) for each source that uses the term. ``docs`` has the columns lang, source and text without NULLs.
    """
    start, stop, marks, complete = 0, FIRST_BYTES, None, []
    while True:
        level = stored(_counts(docs, start, stop, marks).where((F.col("docs") >= least) | (F.col("open") >= least)), "term-prefixes")
        complete.append(level.where(F.col("docs") >= least).select("lang", F.col("term").cast("string").alias("term"), "counts"))
        marks = _marks(level.where(F.col("open") >= least))
        if marks is None:
            return reduce(DataFrame.unionByName, complete)
        start, stop = stop, 2 * stop


def _share(n: str, total: str) -> Column:
    """The smoothed share of a term in billionths, plus one; exact for any count."""
    base = F.col(total) + 2 * F.col("terms")
    wide = F.lit(SCALE).cast("decimal(10,0)") * (F.col(n).cast("decimal(19,0)") + 2)
    return 1 + F.when(F.col(n) < FITS, F.call_function("div", (F.col(n) + 2) * F.lit(SCALE), base)).otherwise(F.call_function("div", wide, base))


def _pair_values(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """For each two sources of a language (a, b), the sum of the differences over all kept terms.

    The list of sources goes with the tasks; the result has a row for every two of them, so it is the smaller part.
    """
    sources: dict[str, dict[str, int]] = {}
    bases: dict[str, list[int]] = {}
    for lang, source, total, kept in groups.select("lang", "source", "total", "terms").collect():
        sources.setdefault(lang, {})[source] = len(sources.get(lang, ()))
        bases.setdefault(lang, []).append(max(total + 2 * kept, 1))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            langs, lists = b.column(0).to_pylist(), b.column(1).to_pylist()
            for lang in set(langs):
                of, base, rows = sources[lang], bases[lang], [x for x, y in zip(lists, langs) if y == lang]
                p = np.tile(np.array([1 + SCALE * 2 // x for x in base], dtype=np.int64), (len(rows), 1))
                for i, row in enumerate(rows):
                    for s in row:
                        at = of[s["source"]]
                        p[i, at] = 1 + SCALE * (s["n"] + 2) // base[at]
                total = sums.setdefault(lang, np.zeros((len(of), len(of)), dtype=np.int64))
                for a in range(len(of) - 1):
                    own, other = p[:, a:a + 1], p[:, a + 1:]
                    total[a, a + 1:] += ((own - other) ** 2 // (own + other)).sum(axis=0)
        for lang, total in sums.items():
            names = list(sources[lang])
            for a in range(len(names) - 1):
                n = len(names) - a - 1
                yield pa.RecordBatch.from_arrays([pa.array([lang] * n, pa.string()), pa.array([names[a]] * n, pa.string()),
                                                  pa.array(names[a + 1:], pa.string()), pa.array(total[a, a + 1:])], names=["lang", "a", "b", "value"])

    found = terms.select("lang", "counts").mapInArrow(add, "lang string, a string, b string, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = MIN_DOCUMENTS,
               top: int = TOP_TERMS) -> DataFrame:
    """Rows (lang, source, part, item, value, rank): per source, how much each other source differs, and its most typical terms.

    Part 'pair' has every other source of the language with the differences of all kept terms added up. Part 'term' has the ``top``
    kept terms that the source uses more than the language as a whole. A difference is (p - q)^2 / (p + q) of the smoothed
    shares, in billionths and rounded down. Ranks start at 1 with the largest value; ties go to the first item in byte order.
    NULL texts, languages and sources count as empty ones. A language without kept terms has pairs of value 0. Repeated
    rows count as documents of their own, and other columns are ignored. One document must fit in a task's memory, and so must a
    number for every two sources of a language.
    """
    bare = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    kept = frequent_terms(bare, least)
    lang_n = F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y["n"])
    terms = kept.select("lang", "term", lang_n.alias("lang_n"), F.inline("counts"))
    langs = kept.groupBy("lang").agg(F.sum(lang_n).alias("lang_total"), F.count("*").alias("terms"))
    groups = stored(bare.select("lang", "source").distinct()
                    .join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0, ["total", "lang_total", "terms"]), "sources")

    shares = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
    typical = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           F.expr("cast((p - q) * (p - q) div (p + q) as bigint)").alias("value"))
    values = _pair_values(kept, groups)
    both = values.union(values.select("lang", "b", "a", "value"))
    names = groups.select("lang", "source")
    pairs = (names.join(names.select("lang", F.col("source").alias("item")), "lang").where("source != item")
             .join(both.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value"), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    rank = "cast(row_number() over (partition by lang, source order by value desc, item) as int)"
    return (pairs.withColumn("rank", F.expr(rank))
            .unionByName(typical.withColumn("rank", F.expr(rank)).where(F.col("rank") <= top)))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of every source of the documents, by language."""
    return divergence(documents(spark, data_dir))
