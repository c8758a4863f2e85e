"""SimHash near duplicates: documents whose 64-bit fingerprints differ in a few bits, and the groups they form.

A fingerprint bit tells what most of a text's 4-word shingles have at that place of their hashes. Equal fingerprints are one node.
Two fingerprints within the radius agree in at least three of seven parts, so buckets for every choice of three parts bring them
together. A bucket's fingerprints are stored as bit planes: one machine word holds the same bit of 64 of them. Carry-save
counters add up the differences of 64 pairs at a time, and words leave as soon as all of their pairs exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.shingles import LOWER, components
from wipledger.llm.windows import in_pieces
from wipledger.llm.words import documents, stored

SHINGLE = 4
RADIUS = 4
# Parts of a fingerprint as (first bit, end). The radius touches four of them at most.
PARTS = [(0, 10), (10, 19), (19, 28), (28, 37), (37, 46), (46, 55), (55, 64)]
ALIKE = len(PARTS) - RADIUS
# A bucket with more fingerprints is dealt out in pieces, and every two pieces meet in a task of their own.
PIECE = 20_000
# Words of 64 pairs compared together.
WORDS = 1 << 14
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's shingles; a text of fewer than four words is one shingle, one without words gives 0."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = [(a, b - 1) for a, b in zip([0, *ends], ends[SHINGLE - 1:])] or [(0, len(joined))]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), 1 << 16):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans[at:at + (1 << 16)]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all rows that the links (a, b) connect the smallest root among them."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, above := root[root]):
            root[:] = above


def _packed(bits: np.ndarray, words: int) -> np.ndarray:
    """Rows of bits as rows of 64-bit words, with zeros behind them."""
    out = np.zeros((len(bits), words), dtype="<u8")
    rows = np.packbits(bits, axis=1, bitorder="little")
    out.view(np.uint8)[:, :rows.shape[1]] = rows
    return out


def _near(planes: np.ndarray, valid: np.ndarray, shifts: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows (i, i + shift) within the radius, among those marked in ``valid`` (one row of words per shift)."""
    which, word = np.nonzero(valid)
    over = ~valid[which, word]
    shift = shifts[which]
    far, bit = word + shift // 64, (shift % 64).astype(np.uint64)
    back = np.uint64(63) - bit
    ones, twos, fours = (np.zeros(len(word), dtype=np.uint64) for _ in range(3))
    for p, plane in enumerate(planes):
        differ = plane[word] ^ ((plane[far] >> bit) | (plane[far + 1] << np.uint64(1) << back))
        carry = ones & differ
        ones ^= differ
        fours |= twos & carry
        twos ^= carry
        over |= fours & (ones | twos)
        if p % 8 == 7:
            open_ = over != ALL
            if not open_.all():
                word, far, bit, back, shift, over, ones, twos, fours = (
                    x[open_] for x in (word, far, bit, back, shift, over, ones, twos, fours))
    at, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    i = word[at] * 64 + lane
    return i, i + shift[at]


def connected(bucket: np.ndarray, code: np.ndarray) -> np.ndarray:
    """For each row, the first row of its bucket that links within the radius reach; ``bucket`` is sorted."""
    start = np.concatenate([[True], bucket[1:] != bucket[:-1]])
    first = np.flatnonzero(start)
    size = np.diff(np.append(first, len(bucket)))
    number = np.cumsum(start) - 1
    root = np.arange(len(bucket))
    kind = np.ceil(np.log2(size)).astype(int)
    for k in range(1, kind.max(initial=0) + 1):  # buckets of about the same size are compared together
        rows = np.flatnonzero(kind[number] == k)
        if not len(rows):
            continue
        group = number[rows]
        left = first[group] + size[group] - 1 - rows  # how many rows of the bucket follow
        words = -(-len(rows) // 64)
        planes = _packed(np.unpackbits(code[rows].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T,
                         words + (1 << k) // 64 + 2)
        own = np.arange(len(rows))
        heads = np.searchsorted(group, group)
        step, shift = max(1, WORDS // words), 1
        while shift <= left.max() and not np.array_equal(own, heads):
            shifts = np.arange(shift, min(shift + step, left.max() + 1))
            _join(own, *_near(planes, _packed(left >= shifts[:, None], words), shifts, RADIUS))
            shift += step
        root[rows] = rows[own]
    return root


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the near fingerprints of every bucket; rows are sorted by bucket."""
    def settle(bucket: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        root = connected(bucket, code)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(code[root[linked]]), pa.array(code[linked])], names=["a", "b"])

    bucket, code = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for b in batches:
        bucket, code = np.append(bucket, b.column(0).to_numpy()), np.append(code, b.column(1).to_numpy())
        whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        if whole >= WORDS:  # the last bucket may go on in the next batch
            yield settle(bucket[:whole], code[:whole])
            bucket, code = bucket[whole:], code[whole:]
    if len(bucket):
        yield settle(bucket, code)


def near_fingerprints(codes: DataFrame, piece: int = PIECE) -> DataFrame:
    """Links (a, b) by which all fingerprints within the radius of each other are connected. ``codes`` has distinct ones (code)."""
    masks = [sum((1 << end) - (1 << begin) for begin, end in parts) for parts in combinations(PARTS, ALIKE)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("code").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    keyed = codes.select("code", F.explode(keys).alias("key"))
    large = (keyed.groupBy("key").count().where(F.col("count") > piece)
             .select("key", F.ceil(F.col("count") / piece).cast("int").alias("pieces")))
    own = F.pmod(F.xxhash64("code"), F.col("pieces")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda x: x != F.col("own"))
    meetings = F.transform(others, lambda x: F.xxhash64("key", F.least("own", x), F.greatest("own", x)))
    dealt = (keyed.join(large, "key", "left").withColumn("own", own)
             .select("code", F.explode(F.when(F.col("pieces").isNull(), F.array("key")).otherwise(meetings)).alias("bucket")))
    return (dealt.select("bucket", "code").repartition("bucket").sortWithinPartitions("bucket", "code")
            .mapInArrow(_links, "a long, b long"))


def fingerprint_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, fingerprint, component_id), the latter being the smallest key among all documents reachable by links.

    A to Z count as lower case. NULL, empty and blank texts have the fingerprint 0 and link like any other. Repeated rows are
    linked like other copies; a group whose keys are all NULL has no component_id. Other columns are ignored. One document must fit
    in a task's memory.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, texts in in_pieces(batches, 1):
            codes = np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(codes)], names=["key", "code"])

    kind = docs.schema[key].dataType
    marked = stored(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                    .mapInArrow(read, f"key {kind.simpleString()}, code long"), "fingerprints")
    codes = stored(marked.groupBy("code").agg(F.min("key").alias("least")), "distinct-fingerprints")
    groups = components(near_fingerprints(codes.select("code")))
    placed = codes.join(groups, F.col("code") == F.col("node"), "left").withColumn("group", F.coalesce("group", "code"))
    least = placed.groupBy("group").agg(F.min("least").alias("component_id"))
    named = placed.join(least, "group").select("code", "component_id")
    return marked.join(named, "code").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                                             "component_id")


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return fingerprint_groups(documents(spark, data_dir))
