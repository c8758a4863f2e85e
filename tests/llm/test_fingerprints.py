"""SimHash groups against a comparison of all pairs, on texts made up for these tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from wipledger.llm.fingerprints import connected, fingerprint_groups, near_fingerprints


def grouped(codes):
    """The smallest place reachable from each code by steps of at most four bits."""
    group = list(range(len(codes)))
    for a, b in itertools.combinations(range(len(codes)), 2):
        if (codes[a] ^ codes[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def scattered(rng, n, flips):
    """Codes around a few centres, each some flipped bits away."""
    centres = [rng.getrandbits(64) for _ in range(4)]
    return sorted({rng.choice(centres) ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, flips))) for _ in range(n)})


@pytest.mark.parametrize("piece", [20_000, 40])
def test_links_connect_what_all_pairs_connect(spark, piece):
    codes = scattered(random.Random(3), 500, 5)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    links = near_fingerprints(spark.createDataFrame([(c,) for c in signed], "code long"), piece).collect()
    place = {c: i for i, c in enumerate(signed)}
    group = list(range(len(codes)))
    for a, b in sorted({(place[r.a], place[r.b]) for r in links}):
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == grouped(codes) and 4 < len(set(group)) < len(codes) / 2


def test_buckets_of_all_sizes_are_compared_apart():
    rng = random.Random(8)
    sizes = [1, 2, 3, 64, 65, 130, 1, 300]
    parts = [scattered(rng, n, 6) for n in sizes]
    bucket = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    root = connected(bucket, np.array(sum(parts, []), dtype=np.uint64).view(np.int64))
    begin = 0
    for p in parts:
        assert [r - begin for r in root[begin:begin + len(p)]] == grouped(p)
        begin += len(p)


def test_documents_with_odd_rows(spark):
    rng = random.Random(5)
    base = [f"Word{rng.randrange(900)}" for _ in range(600)]
    texts = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "ONE\ttwo"), (6, "é É x y z"), (7, "long " * 100_000), (None, "one two"),
             (None, "alone here"), (9, "one two"), (9, "one two")]
    texts += [(i, " ".join(base[:i] + ["changed"] + base[i + 1:])) for i in range(20, 60)]
    rows = spark.createDataFrame([(k, t, "x") for k, t in texts], "doc_id long, text string, code string")
    codes = [plain_fingerprint(t) for _, t in texts]
    smallest = {}
    for (k, _), g in zip(texts, group := grouped(codes)):
        if k is not None:
            smallest[g] = min(k, smallest.get(g, k))
    expected = [(k, f"{c:016x}", smallest.get(g)) for (k, _), c, g in zip(texts, codes, group)]
    found = [tuple(r) for r in fingerprint_groups(rows).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert fingerprint_groups(rows.where(F.lit(False))).count() == 0
