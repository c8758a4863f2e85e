"""Each stage of the corpus pipeline on small tables made up for these tests, with repeated rows, missing and clashing ids."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, n_words string, copies string, row string, doc string"
ITEM = " ".join(f"q{i}" for i in range(30))


def plain(i, n=80):
    return " ".join(f"plain{(i * 7 + j) % 60} text{j % 9} own{i}x{j}" for j in range(n))


@pytest.fixture(scope="module")
def data_dir(spark):
    folder = tempfile.mkdtemp(prefix="stages-")
    spark.createDataFrame([(i, int(i % 2 == 0), 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def documents(spark, rows):
    return spark.createDataFrame([(k, t, "w", "c", "r", "d") for k, t in rows], SCHEMA)


def kept(df):
    assert df.columns == ["doc_id", "text", "n_words", "copies", "row", "doc"]
    assert all(tuple(r)[2:] == ("w", "c", "r", "d") for r in df.collect())
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_quality_keeps_good_rows_whole(spark, data_dir):
    good = lambda i: " ".join(f"plain{(i * 7 + j) % 60} text{j % 9}" for j in range(40))
    bad = [(3, " ".join(["buy now"] * 60)), (5, None), (7, "few words"), (9, " ".join(f"junk{j % 60}### |{j % 9}" for j in range(40)))]
    rows = [(i, good(i)) for i in range(0, 30, 2)] + [(None, good(2)), (0, good(0))]
    assert kept(P.keep_good(spark, documents(spark, rows + bad), data_dir)) == Counter(rows)


def test_one_of_each_group_stays(spark, data_dir):
    near = plain(1).replace("own1x7 ", "")
    rows = [(1, plain(1)), (1, plain(1)), (None, plain(1)), (None, near), (4, plain(2)), (4, plain(3)), (5, plain(3)), (6, None), (6, None), (7, "")]
    found = Counter(t for (_, t), n in kept(P.keep_one_of_each(spark, documents(spark, rows), data_dir)).items() for _ in range(n))
    assert found[plain(1)] + found[near] == 1
    assert (found[plain(2)], found[plain(3)], found[None], found[""]) == (1, 1, 2, 1)


def test_documents_with_benchmark_items_go(spark, data_dir):
    rows = [(1, plain(1)), (None, f"{plain(2)} {ITEM}"), (3, f"{ITEM} {plain(3)}"), (3, plain(3)), (None, plain(4)), (5, None)]
    assert kept(P.drop_benchmarks(spark, documents(spark, rows), data_dir)) == Counter(rows[i] for i in (0, 3, 4, 5))


def test_mixing_repeats_and_sharding_keeps_documents(spark, data_dir):
    rows = [(i, plain(i) if i % 2 == 0 else " ".join(f"junk{(i + j) % 50}###" for j in range(90))) for i in range(30)] + [(None, None)]
    docs = documents(spark, rows)
    mixed = kept(P.mix(spark, docs, data_dir))
    assert set(mixed) <= set(rows) and all(mixed[r] > 0 for r in rows[0:30:2])
    placed = P.shard(spark, docs, data_dir)
    assert Counter((r.doc_id, r.text) for r in placed.collect()) == Counter(rows)
    assert {"shard", "slot", "size"} <= set(placed.columns)


def test_stages_follow_each_other_and_take_empty_tables(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name in ("labels", "benchmark"):
        os.symlink(os.path.join(data_dir, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    documents(spark, [(1, "x")]).where(F.lit(False)).write.parquet(os.path.join(folder, "documents.parquet"))
    assert P.run(spark, folder).count() == 0
