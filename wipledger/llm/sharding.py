"""Sharding by histogram sort: shards of nearly equal bytes, cut from one global order of the documents.

Documents are ordered by a hash of their text and then by key, so equal texts lie side by side. The bytes below a set of
probes are counted exactly over all partitions; the probes around each wanted boundary are refined until one meets
the tolerance. Only then do the documents move, once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.words import documents, stored

PROBES = 64
LOW, HIGH = -(1 << 63), (1 << 63) - 1


def _below(order: DataFrame, column: str, probes: list[int]) -> list[int]:
    """Exact bytes of the rows whose ``column`` is less than each probe."""
    edges = np.array(probes, dtype=np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(edges) + 1, dtype=np.int64)
        for b in batches:
            place = np.searchsorted(edges, b.column(0).to_numpy(zero_copy_only=False), side="right")
            np.add.at(sums, place, b.column(1).to_numpy(zero_copy_only=False))
        full = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(sums[full])], names=["place", "bytes"])

    parts = order.select(column, "size").mapInArrow(count, "place long, bytes long")
    sums = np.zeros(len(edges) + 1, dtype=np.int64)
    for place, size in parts.groupBy("place").agg(F.sum("bytes")).collect():
        sums[place] = size
    return np.cumsum(sums)[:-1].tolist()


def _splitters(order: DataFrame, column: str, targets: list[int], slack: float) -> list[tuple[int, int, int]]:
    """For each target, the value of ``column`` with the bytes below it nearest to the target, these bytes, and a lower probe.

    Refinement of a target ends when a probe lies within ``slack`` bytes, or no value is left between its two probes. In the
    second case, the rows with the value of the lower probe hold the target.
    """
    low, high = [LOW] * len(targets), [HIGH] * len(targets)
    best: list[tuple[float, int, int]] = [(math.inf, LOW, 0)] * len(targets)
    active = list(range(len(targets)))
    while active:
        probes = sorted({p for i in active for k in range(PROBES + 1)
                         for p in [low[i] + (high[i] - low[i]) * k // PROBES]})
        counted = list(zip(probes, _below(order, column, probes)))
        for i in active:
            for p, n in counted:
                best[i] = min(best[i], (abs(n - targets[i]), p, n))
                if n <= targets[i]:
                    low[i] = max(low[i], p)
                else:
                    high[i] = min(high[i], p)
        active = [i for i in active if best[i][0] > slack and high[i] - low[i] > 1]
    return [(b[1], b[2], at) for b, at in zip(best, low)]


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", tolerance: float = 0.01,
                    rows_per_task: int = 100_000) -> DataFrame:
    """Add ``size`` (bytes of the text plus 16), ``shard`` and ``slot``, the place within the shard.

    A boundary lies between different texts if such a place exists within ``tolerance`` of a shard's bytes or half of
    the largest document, and otherwise between two copies of one text, at the nearest key. So copies stay together
    unless they are too many for it. Rows equal in key and text always share a shard; NULL texts count as empty and
    NULL keys come first. Columns of ``docs`` with the name of an added one are replaced.
    """
    sized = (docs.withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16)
             .withColumn("_hash", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
             .withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(LOW))))
    order = stored(sized.select("_hash", "_key", "size"), "shard-order")
    total, largest, rows = order.agg(F.sum("size"), F.max("size"), F.count("*")).first()
    total, largest = total or 0, largest or 0
    targets = [total * i // shards for i in range(1, shards)]
    slack = total / shards * tolerance
    cuts, split = [], defaultdict(list)
    for target, (h, n, holder) in zip(targets, _splitters(order, "_hash", targets, slack)):
        if abs(n - target) > max(slack, largest / 2):
            split[holder].append(target)
        else:
            cuts.append((h, LOW))
    groups = sorted(split)
    for group, start in zip(groups, _below(order, "_hash", groups) if groups else []):
        inside = _splitters(order.where(F.col("_hash") == group), "_key", [target - start for target in split[group]], 0)
        cuts += [(group, k) for k, _, _ in inside]
    bounds = sorted(cuts)
    shard = F.lit(0)
    for h, k in bounds:
        shard = shard + ((F.col("_hash") > h) | ((F.col("_hash") == h) & (F.col("_key") >= k))).cast("int")
    # A shard may be too large for one task, so its rows move to several, and slots continue from one to the next.
    pieces = max(1, math.ceil((rows or 0) / shards / rows_per_task))
    placed = order.select(shard.alias("shard"), F.pmod("_key", F.lit(pieces)).alias("piece")).groupBy("shard", "piece").count()
    first, at = {}, {}
    for s, p, n in sorted(map(tuple, placed.collect())):
        first[s, p] = at.get(s, 0)
        at[s] = first[s, p] + n
    start = F.create_map(*[F.lit(x) for (s, p), n in first.items() for x in (s * pieces + p, n)]) if first else F.lit(None).cast("map<int,bigint>")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for b in batches:
            place = b.column(b.schema.get_field_index("_place")).to_pylist()
            slots = []
            for p in place:
                slots.append(seen.get(p, 0))
                seen[p] = slots[-1] + 1
            i = b.schema.get_field_index("slot")
            yield b.set_column(i, b.schema.field(i), pa.array(slots, pa.int64()))

    moved = (sized.withColumn("shard", shard)
             .withColumn("_place", (F.col("shard") * pieces + F.pmod("_key", F.lit(pieces))).cast("int"))
             .withColumn("slot", F.lit(0).cast("long")))
    moved = moved.repartition(shards * pieces, "_place").sortWithinPartitions("_place", "_hash", "_key")
    return (moved.mapInArrow(number, moved.schema)
            .withColumn("slot", F.col("slot") + F.coalesce(F.element_at(start, F.col("_place")), F.lit(0)))
            .drop("_hash", "_key", "_place"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, checksum, shard and slot of every document in 40 shards of nearly equal bytes."""
    placed = shard_documents(documents(spark, data_dir).select("doc_id", "text"), 40)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
