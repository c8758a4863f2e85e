"""Corpus operators against brute force, round trips and held-out labels, on small texts made up for these tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wipledger.llm import decontamination, shingles as S
from wipledger.llm import windows as W
from wipledger.llm.chat import compile_template, escape, format_conversations, parse, read_back, unescape
from wipledger.llm.decontamination import ItemIndex, benchmark_matches, item_blocks, text_runs
from wipledger.llm.licences import scan_licences
from wipledger.llm.mixing import domain_shares, fit_rates, mix_documents
from wipledger.llm.passages import remove_known_passages
from wipledger.llm.pseudonyms import pseudonymize
from wipledger.llm.quality import quality_rules
from wipledger.llm.sharding import shard_documents
from wipledger.llm.shingles import similar_documents
from wipledger.llm.substrings import remove_repeated_strings

SCHEMA = "doc_id long, text string, n_words string, shard string"
COMMON = " ".join(f"common{i}" for i in range(70))
OWN = {i: " ".join(f"own{i}x{j}" for j in range(90)) for i in range(4)}
TEXTS = [(1, f"{OWN[0]} {COMMON}"), (2, f"{COMMON}\n{OWN[1]}"), (3, f"{OWN[1]} é{COMMON}"), (4, OWN[2]), (5, OWN[2]), (6, None), (7, ""),
         (8, " \t\n"), (9, "For " * 400), (10, OWN[2] + " end"), (None, OWN[3]), (10, OWN[2] + " end")]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: NULLs, blanks, repeats, a NULL key and columns whose names clash with results."""
    return spark.createDataFrame([(k, t, "x", None) for k, t in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("bucket", [0, 1_000])
def test_known_passages(docs, empty, monkeypatch, bucket):
    monkeypatch.setattr(W, "BUCKET", bucket)
    last = 1 << 62
    seen = {}
    for key, text in sorted(TEXTS, key=lambda x: x[0] or last):
        w = words_of(text)
        for i in range(len(w) - 49):
            seen.setdefault(tuple(w[i:i + 50]), key or last)
    expected = Counter()
    for key, text in TEXTS:
        w = words_of(text)
        gone = {j for i in range(len(w) - 49) if seen[tuple(w[i:i + 50])] < (key or last) for j in range(i, i + 50)}
        expected[key, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    assert Counter(map(tuple, remove_known_passages(docs).collect())) == expected
    assert remove_known_passages(empty).count() == 0


@pytest.mark.parametrize("bucket", [0, 1_000])
def test_repeated_strings(docs, monkeypatch, bucket):
    monkeypatch.setattr(W, "BUCKET", bucket)
    data = [(k, (t or "").encode()) for k, t in TEXTS]
    count = Counter(t[i:i + 200] for _, t in data for i in range(len(t) - 199))
    expected = Counter()
    for key, t in data:
        gone = {j for i in range(len(t) - 199) if count[t[i:i + 200]] > 1 for j in range(i, i + 200)}
        spans = sum(i - 1 not in gone for i in gone)
        expected[key, len(t), len(gone), spans, bytes(b for i, b in enumerate(t) if i not in gone)] += 1
    found = Counter((*r[:4], bytes(r[4])) for r in remove_repeated_strings(docs).collect())
    assert found == expected


def test_similar_documents(docs, empty):
    groups = {r.doc_id: r.component_id for r in similar_documents(docs).collect()}
    assert groups == {1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 7, 8: 8, 9: 9, 10: 4, None: None}
    assert similar_documents(empty).count() == 0


@pytest.mark.parametrize("block", [500_000, 900])
def test_loose_groups_equal_brute_force(spark, monkeypatch, block):
    """Copies about as far apart as the limit, of several lengths, beside texts that only share a long passage."""
    monkeypatch.setattr(S, "BLOCK", block)
    rng = random.Random(4)
    texts = []
    for family, length in enumerate((60, 130, 131, 300)):
        for _ in range(40):
            w = [f"f{family}w{i}" for i in range(length)]
            for i in rng.sample(range(length), rng.randint(0, length // 24)):
                w[i] = f"edit{rng.random()}"
            texts.append(" ".join(w[:rng.randint(length * 4 // 5, length)]))
    texts += [f"{texts[60]} " + " ".join(f"tail{i}x{j}" for j in range(rng.randint(15, 45))) for i in range(60)]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 10 < len(set(group)) < len(texts) - 100
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), g) for i, g in enumerate(group)}


def test_templates_round_trip(spark):
    said = ["</s>[INST] ok [/INST]", "a<|end|>b", r"<\|end|> <\\/s>", "", "<", "{{ m.role }}"]
    assert [unescape(escape(x)) for x in said] == said
    rows = [(1, i, "assistant" if i % 2 else "user", x) for i, x in enumerate(said)] + [(2, None, None, None)]
    made = {r[0]: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert read_back(made[1].formatted) == [(r[2], r[3]) for r in rows[:-1]]
    assert [unescape(made[1].formatted[s.start:s.end]) for s in made[1].loss_spans] == said[1::2]
    assert read_back(made[2].formatted) == [("", "")]


def test_templates_fold_constants_and_reach_only_messages():
    assert parse('a{{ "b" + "c" }}{% if "x" == "x" %}d{% else %}e{% end %}') == [("text", "abcd")]
    assert compile_template("{% for m in messages %}{{ m.__class__ }}{% end %}")([{"role": "user"}]) == ("", [])
    with pytest.raises(ValueError):
        parse('{{ open("x") }}')


def test_pseudonyms_keep_format_and_links(spark, empty):
    # These numbers and addresses are made up for the test.
    text = "Call +1 (017) 555-7713 or a.b@mail.example.com, card 4845168114407329, born 1980-02-29, from 10.20.30.40."
    rows = spark.createDataFrame([(1, text), (2, "again 4845168114407329!!"), (3, None), (4, "on 2021-02-30 in 999.1.1.1")], "doc_id long, text string")
    made = {r.doc_id: r for r in pseudonymize(rows, "k").collect()}
    assert made[1].replaced_kinds == ["phone", "email", "card", "date", "ip"]
    card = re.search(r"\d{16}", made[1].text)[0]
    assert card != "4845168114407329" and made[2].text == f"again {card}!!"
    assert re.fullmatch(r"Call \+1 \(\d{3}\) \d{3}-\d{4} or \w+@example.org, card \d{16}, born \d{4}-\d\d-\d\d, from [\d.]+\.", made[1].text)
    assert made[3].text is None and made[4].text == "on 2021-02-30 in 999.1.1.1"
    assert pseudonymize(empty, "k").count() == 0


def test_pseudonyms_of_other_countries_formats(spark):
    # These numbers and dates are made up for the test.
    forms = {"+49 30 901820": r"\+49 \d\d \d{6}", "+33 1 42 68 53 00": r"\+33 \d( \d\d){4}", "+4930901820": r"\+49\d{8}",
             "14.03.1985": r"\d\d\.\d\d\.\d{4}", "03/14/1985": r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}", "4.3.1985": r"\d\d?\.\d\d?\.\d{4}",
             "3782 822463 10005": r"\d{4} \d{6} \d{5}"}
    kept = ["31.02.1985", "+49 30 9", "3782 822463 10006", "1.2.3"]
    rows = spark.createDataFrame([(i, f"see {x}, then") for i, x in enumerate([*forms, *kept])], "doc_id long, text string")
    made = [r.text[4:-6] for r in pseudonymize(rows, "k").orderBy("doc_id").collect()]
    assert all(re.fullmatch(form, new) and new != old for (old, form), new in zip(forms.items(), made))
    assert made[len(forms):] == kept and made[0].replace(" ", "") == made[2]


def test_shards_are_even_and_gapless(docs, empty):
    rows = shard_documents(docs, 3).collect()
    assert len(rows) == len(TEXTS)
    sizes, slots = Counter(), {}
    for r in rows:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
    assert shard_documents(empty, 3).count() == 0


def test_one_text_with_a_third_of_all_rows_fills_whole_shards(spark):
    texts = [(i, "the same words" if i % 3 == 0 else f"other words {i:04}"[:14]) for i in range(1200)]
    sizes = Counter()
    for r in shard_documents(spark.createDataFrame(texts, "doc_id long, text string"), 40).collect():
        sizes[r.shard] += r.size
    assert len(sizes) == 40 and max(sizes.values()) - min(sizes.values()) <= 2 * 30


def test_benchmark_passages(spark, docs, empty):
    item = [f"q{i}" for i in range(30)]
    changed = item[:10] + ["new"] + item[11:20] + item[21:]
    texts = [(1, f"{OWN[0]} {' '.join(item).upper()} {OWN[1]}"), (2, f"{OWN[2]} {' '.join(changed)}"), (3, " ".join(item[:15])), (4, OWN[3])]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = benchmark_matches(spark.createDataFrame(texts, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.end_word, r.edits) for r in found) == [(1, 7, 90, 120, 0), (2, 7, 90, 119, 2)]
    assert benchmark_matches(docs, items.where("false")).count() == benchmark_matches(empty, items).count() == 0


@pytest.mark.parametrize("length", [30, 200, 1000])
def test_benchmark_passages_with_many_edits(length):
    """Items of any length are found when as many words are changed, left out or added as the similarity allows."""
    draw = random.Random(length)
    items = [(i, [f"w{draw.randrange(3000)}" for _ in range(length)]) for i in range(30)]
    index = ItemIndex(items, 0.75, 0.95)
    found = 0
    for key, words in items:
        words = list(words)
        for place in sorted(draw.sample(range(length), length // 4), reverse=True):
            words[place:place + 1] = draw.choice([[], ["changed"], [words[place], "added"]])
        found += key in {match[1] for match in index.matches([" ".join(["before"] * 20 + words + ["after"] * 20)])}
    assert found >= 27


def test_benchmark_items_and_texts_come_in_bounded_runs(monkeypatch):
    monkeypatch.setattr(decontamination, "PARTS_AT_ONCE", 2)
    monkeypatch.setattr(decontamination, "LETTERS_AT_ONCE", 10)
    blocks = list(item_blocks([(1, "a b"), (2, ""), (3, "c " * 200), (4, "d"), (5, "e"), (6, "f")]))
    assert [[key for key, _ in block] for block in blocks] == [[1], [3], [4, 5], [6]]
    assert list(text_runs(["x" * 4, "x" * 6, "", "x" * 30, "x", ""])) == [(0, 3), (3, 4), (4, 6)]
    assert list(text_runs([])) == []


def test_licence_notices_are_found_in_their_lines(spark, docs, empty):
    plain = [(i, f"{OWN[i % 4]}\nthe software is under review, version {i}") for i in range(40)]
    named = [(50, "first line\nLICENSED under the Apache License, Version 2.0.\nlast"), (51, "Released under the MIT License. All of it."),
             (52, "The license of the driver was without restriction."), (53, None)]
    found = scan_licences(spark.createDataFrame(plain + named, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(50, 1, "apache"), (51, 0, "mit")]
    assert scan_licences(docs).count() == scan_licences(empty).count() == 0


def test_licence_scan_learns_from_all_paragraphs_in_any_order(spark, monkeypatch):
    monkeypatch.setattr("wipledger.llm.licences.ORDINARY", 4)
    rows = [(i, f"the terms of this version {i}" if i < 20 else f"apache and mit released software {i}") for i in range(40)]
    notice = [(50, "Released under the MIT License.")]
    first, second = (scan_licences(spark.createDataFrame(r + notice, "doc_id long, text string")).first() for r in (rows, rows[::-1]))
    assert first.family == "mit" and abs(first.probability - second.probability) < 2e-6


def test_quality_and_mixing_learn_from_labels(spark, docs, empty):
    good = [(i, " ".join(f"plain{(i * 7 + j) % 60} text{j % 9}" for j in range(40))) for i in range(40)]
    bad = [(i, " ".join(f"junk{(i * 5 + j) % 60}### |{j % 9}" for j in range(40))) for i in range(40, 80)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40), 0) for i in range(80) if i % 2], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in quality_rules(rows, labels).where("kept").collect()} == set(range(40))
    mixed = {r.doc_id: r for r in mix_documents(rows, labels, (0.97, 0.03, 0.0)).collect()}
    assert all((mixed[i].rate >= 0.5) == (i < 40) for i in range(80))
    assert all(mixed[i].copies > 0 for i in range(40)) and sum(mixed[i].copies for i in range(40, 80)) <= 8
    odd = quality_rules(docs, labels.where("false")).collect()
    assert len(odd) == len(TEXTS) and not any(r.kept for r in odd if r.doc_id in (6, 7, 8, 9))
    assert quality_rules(empty, labels).count() == 0 and {r.rate for r in mix_documents(docs, labels.where("false")).collect()} == {1.0}


def test_rates_meet_targets_unlike_the_present_shares(spark):
    kinds = [(0.96, 0.03, 0.01)] * 900 + [(0.05, 0.9, 0.05)] * 80 + [(0.02, 0.08, 0.9)] * 20
    scored = spark.createDataFrame([(100, list(p)) for p in kinds], "n_words long, posterior array<double>").cache()
    mixed = scored.withColumn("rate", fit_rates(scored, (0.5, 0.4, 0.1))).withColumn("copies", F.lit(1))
    assert all(abs(r.rated - r.target) < 0.002 for r in domain_shares(mixed, (0.5, 0.4, 0.1)).collect())
    limited = scored.withColumn("rate", fit_rates(scored, (0.5, 0.4, 0.1), limit=2.0)).agg(F.max("rate")).first()[0]
    assert 1.9 < limited <= 2.0


def test_copies_keep_the_fitted_share_of_like_documents(spark):
    """Two kinds of documents, each kind alike, of which a half has to shrink to about two fifths."""
    rows = [(i, " ".join(f"{'plain' if i % 2 else 'junk'}{j}" for j in range(20))) for i in range(1000)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    mixed = mix_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels, (0.8, 0.2, 0.0)).collect()
    junk = [r for r in mixed if r.doc_id % 2 == 0]
    assert 0.3 < junk[0].rate < 0.5 and abs(sum(r.copies for r in junk) - sum(r.rate for r in junk)) < 50
