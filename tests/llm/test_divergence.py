"""The divergence of sources against plain counting, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wipledger.llm import divergence as D


def plain_divergence(rows, least=10, top=10):
    rows = [tuple(x or "" for x in r[1:4]) for r in rows]
    terms_of = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    docs, counts = Counter(), {(lang, source): Counter() for _, lang, source in rows}
    for text, lang, source in rows:
        found = terms_of(text)
        docs.update({(lang, t) for t in found})
        counts[lang, source].update(found)
    out = []
    for lang in {r[1] for r in rows}:
        kept = [t for (x, t), n in docs.items() if x == lang and n >= least]
        sources = [s for x, s in counts if x == lang]
        n_of = {s: {t: counts[lang, s][t] for t in kept} for s in sources}
        n_of[None] = {t: sum(n_of[s][t] for s in sources) for t in kept}
        p = {s: {t: 1 + 10 ** 9 * (n + 2) // (sum(c.values()) + 2 * len(kept)) for t, n in c.items()} for s, c in n_of.items()}
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pair = [(sum(f(p[s][t], p[o][t]) for t in kept), o) for o in sources if o != s]
            term = [(f(p[s][t], p[None][t]), t) for t in kept if n_of[s][t] and p[s][t] > p[None][t]]
            for part, items, end in (("pair", pair, None), ("term", term, top)):
                order = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:end]
                out += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(order)]
    return sorted(out)


@pytest.mark.parametrize("held", [1_000_000, 5])
def test_divergence_equals_plain_counting(spark, monkeypatch, held):
    monkeypatch.setattr(D, "HELD", held)
    rng = random.Random(2)
    common = ["The", "a", "été", "審査", "over", "overtly", "overt", "Internationalisation", "x" * 70, "x" * 69 + "y", "K", "ſ", "naïve_word"]
    rows = [(i, " ".join(rng.choices(common + [f"rare{chr(97 + i % 26)}{'z' * (i % 9)}"], k=rng.randint(0, 40))), rng.choice(["en", "fr", None]),
             rng.choice(["s1", "s1", "s1", "s2", "ü", None])) for i in range(240)]
    rows += [(None, None, "de", "only"), (1, "", "de", "other"), (1, "", "de", "other"), (2, "few Words", "it", "s1"), (3, "long " * 60_000, "en", "s9")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, source string, n int")
    assert sorted(map(tuple, D.divergence(docs).collect())) == plain_divergence(rows)
    assert D.divergence(docs.where(F.lit(False))).count() == 0


def test_shares_are_exact_for_any_count(spark):
    cases = [(0, 1, 1), (7, 13, 4), (D.FITS - 1, 10 ** 13, 5), (D.FITS, 10 ** 13, 5), (5 * 10 ** 15, 9 * 10 ** 15, 10 ** 6)]
    found = spark.createDataFrame(cases, "n long, total long, terms long").select(D._share("n", "total").alias("p")).collect()
    assert [r.p for r in found] == [1 + 10 ** 9 * (n + 2) // (total + 2 * v) for n, total, v in cases]
