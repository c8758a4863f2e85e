"""Finds windows of a fixed number of symbols (words or bytes) that occur more than once in a corpus.

Each window is filed under its minimiser, the smallest hash among the runs of symbols that start in its first part.
Neighbouring windows mostly share it and travel together as one packed string. Equal packed strings are resolved by their
hashes alone. Only strings that share a minimiser with different ones move to its bucket, where their windows are sorted.
A minimiser with very many different strings has no bucket: its windows are resolved one by one like packed strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipledger.llm.words import BLANKS, stored

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SYMBOL_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
BLANK = np.isin(np.arange(256), np.frombuffer(BLANKS.encode(), dtype=np.uint8))
BYTES_AT_ONCE = 2 << 20
# More different packed strings than this under one minimiser are not gathered in a bucket.
BUCKET = 1_000


def _powers(base: int, n: int, cache: dict[int, np.ndarray] = {}) -> np.ndarray:
    if base not in cache or len(cache[base]) < n:
        steps = np.full(max(n, BYTES_AT_ONCE + 1), base, dtype=np.uint64)
        steps[0] = 1
        cache[base] = np.multiply.accumulate(steps)
    return cache[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of any stretch of a list of symbols, from one running sum."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * _powers(BASE, len(symbols)), out=self.sums[1:])
        self.shift = _powers(INVERSE, len(symbols) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts])

    def runs(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` symbols."""
        n = max(0, len(self.sums) - length)
        return mixed((self.sums[length:] - self.sums[:n]) * self.shift[:n])


def read_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, None]:
    """Symbols of all texts, and where each text begins; the last entry is the end."""
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    return SYMBOL_CODES[data], np.cumsum([0] + [len(t) for t in texts]), None


def read_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``read_bytes`` with words as symbols, and the first and end byte of each word."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    blank = np.concatenate([[True], BLANK[data]])
    starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    begins = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    return Hashes(SYMBOL_CODES[data]).of(starts, ends), begins, np.stack([starts, ends])


@dataclass(frozen=True)
class Windows:
    """Windows of ``size`` symbols, with minimisers of ``run`` symbols."""

    size: int
    run: int
    read: Callable
    unit: str

    def pack(self, texts: list[bytes]) -> dict[str, np.ndarray]:
        """The packed strings of the texts: text, first window, number of windows, minimiser, hash, and whether one repeats itself."""
        symbols, begins, _ = self.read(texts)
        hashes = Hashes(symbols)
        grams = hashes.runs(self.run)
        least, span = grams, 1
        width = self.size - self.run + 1
        while span * 2 <= width:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        if width > span and len(least):
            least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        text = np.repeat(np.arange(len(texts)), np.diff(begins))[:len(least)]
        at = np.flatnonzero(begins[text + 1] - np.arange(len(text)) >= self.size) if len(least) and len(symbols) >= self.size else np.zeros(0, int)
        if not len(at):
            return {c: np.zeros(0, np.int64) for c in ("text", "start", "n", "key", "pack", "again")}
        new = np.concatenate([[True], (np.diff(at) != 1) | (least[at[1:]] != least[at[:-1]]) | (text[at[1:]] != text[at[:-1]])])
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(at)))
        start = at[first]
        # A minimiser that leaves the window while its hash stays the least occurs again within the same string.
        leaves = (grams[at] == least[at]) & ~np.append(new[1:], True)
        return {"text": text[start], "start": start - begins[text[start]], "n": n, "key": least[start].view(np.int64),
                "pack": hashes.of(start, start + n + self.size - 1).view(np.int64), "again": np.logical_or.reduceat(leaves, first)}


def in_pieces(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of the batches with about as many bytes of text as are hashed at once."""
    for b in batches:
        texts = [x or b"" for x in b.column(column).cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            size += len(t)
            if size >= BYTES_AT_ONCE or i == len(texts) - 1:
                yield b.slice(start, i + 1 - start), texts[start:i + 1]
                start, size = i + 1, 0


def _with_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key another row shares, and those that repeat themselves."""
    held, before = None, None  # the last row so far, and the key of the row before it
    for b in batches:
        if not b.num_rows:
            continue
        rows = pa.Table.from_batches([b] if held is None else [held, b]).combine_chunks().to_batches()[0]
        key = rows.column("key").to_numpy()
        same = np.concatenate([[before is not None and before == key[0]], key[1:] == key[:-1], [False]])
        keep = same[:-1] | same[1:] | rows.column("again").to_numpy(zero_copy_only=False)
        yield rows.slice(0, len(key) - 1).filter(pa.array(keep[:-1]))
        held, before = rows.slice(len(key) - 1), key[-2] if len(key) > 1 else before
    if held is not None and (held.column("again")[0].as_py() or before == held.column("key")[0].as_py()):
        yield held


def repeated_windows(docs: DataFrame, windows: Windows, first_stays: bool) -> DataFrame:
    """Rows (id, start, n): n windows of a text, from the symbol ``start`` on, that also occur elsewhere.

    ``docs`` has the columns id (a hash of key and text), rank, key and text. With ``first_stays``, a window counts only if it
    occurs in a text of lower rank; else any other occurrence counts, also one in the same text.
    """
    found = "id long, rank long, start int, n int, key long, pack long, again boolean"

    def pack(batches):
        for b, texts in in_pieces(batches, 2):
            p = windows.pack(texts)
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(p["text"])), b.column(1).take(pa.array(p["text"])), pa.array(p["start"], pa.int32()),
                 pa.array(p["n"], pa.int32()), pa.array(p["key"]), pa.array(p["pack"]), pa.array(p["again"], pa.bool_())],
                names=["id", "rank", "start", "n", "key", "pack", "again"])

    who = F.col("rank") if first_stays else F.xxhash64("id", "start")
    rows = docs.select("id", "rank", "text").mapInArrow(pack, found).withColumn("who", who).drop("rank")
    packs = stored(rows.repartition("key").sortWithinPartitions("key").mapInArrow(_with_company, rows.schema), f"{windows.unit}-packs")
    distinct = packs.groupBy("key", "pack").agg(F.min("who").alias("first"), F.count("*").alias("copies"))
    keys = distinct.groupBy("key").agg(F.count("*").alias("strings"))
    judged = packs.join(distinct.join(keys, "key"), ["key", "pack"])
    repeated = (F.col("who") > F.col("first")) if first_stays else F.col("copies") > 1
    open_ = (F.col("who") == F.col("first")) & (F.col("strings") > 1)
    if not first_stays:
        open_ = open_ | (F.col("again") & (F.col("copies") == 1))
    rest = judged.where(open_)
    few = _in_buckets(docs, rest.where(F.col("strings") <= BUCKET), windows, first_stays)
    many = _one_by_one(docs, rest.where(F.col("strings") > BUCKET), windows, first_stays)
    return judged.where(repeated).select("id", "start", "n").unionByName(few).unionByName(many)


def _with_strings(docs: DataFrame, rest: DataFrame) -> DataFrame:
    lists = rest.groupBy("id").agg(F.collect_list(F.struct("start", "n", "key", "who")).alias("strings"))
    # The same columns as in with_repeats, so that the texts move only once for both.
    return docs.select("id", "key", "text").join(lists, "id")


def _in_buckets(docs: DataFrame, rest: DataFrame, windows: Windows, first_stays: bool) -> DataFrame:
    """Send each packed string to the bucket of its minimiser and sort the windows there."""
    def cut(batches):
        for b, texts in in_pieces(batches, 2):
            rows = []
            for i, strings in enumerate(b.column(3).to_pylist()):
                _, _, places = windows.read([texts[i]])
                for s in strings:
                    end = s["start"] + s["n"] + windows.size - 1
                    part = (texts[i][s["start"]:end] if places is None else
                            b" ".join(texts[i][x:y] for x, y in places[:, s["start"]:end].T.tolist()))
                    rows.append((b.column(0)[i].as_py(), s["start"], s["key"], s["who"], part))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else
                                             [pa.array([], t) for t in kinds], names=["id", "start", "key", "who", "part"])

    def settle(rows: pa.Table) -> pa.RecordBatch:
        texts = rows.column("part").to_pylist()
        symbols, begins, _ = windows.read(texts)
        key, who, start, ids = (rows.column(c).to_numpy() for c in ("key", "who", "start", "id"))
        text = np.repeat(np.arange(len(texts)), np.diff(begins))
        at = np.flatnonzero(begins[text + 1] - np.arange(len(text)) >= windows.size)
        text, code = text[at], Hashes(symbols).of(at, at + windows.size)
        code = mixed(code ^ mixed(key[text].view(np.uint64)))
        order = np.lexsort((who[text], code))
        head = np.concatenate([[True], code[order[1:]] == code[order[:-1]]])
        head[1:] = ~head[1:]
        group = np.cumsum(head) - 1
        if first_stays:
            again = who[text[order]] > who[text[order[head]]][group]
        else:
            again = np.bincount(group)[group] > 1
        hit = np.sort(order[again])
        if not len(hit):
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64()), pa.array([], pa.int32()), pa.array([], pa.int32())], names=["id", "start", "n"])
        first = np.flatnonzero(np.concatenate([[True], (np.diff(at[hit]) != 1) | (np.diff(text[hit]) != 0)]))
        n, t = np.diff(np.append(first, len(hit))), text[hit[first]]
        return pa.RecordBatch.from_arrays([pa.array(ids[t]), pa.array(start[t] + at[hit[first]] - begins[t], pa.int32()),
                                           pa.array(n, pa.int32())], names=["id", "start", "n"])

    def sort(batches):
        held, size = [], 0
        for b in batches:
            held.append(b)
            size += b.nbytes
            if size >= BYTES_AT_ONCE:
                rows = pa.Table.from_batches(held)
                keys = rows.column("key").to_numpy()
                # The last bucket may go on in the next batch.
                whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield settle(rows.slice(0, whole))
                held = rows.slice(whole).combine_chunks().to_batches()
                size = sum(x.nbytes for x in held) if whole else 0
        if held:
            yield settle(pa.Table.from_batches(held))

    strings = _with_strings(docs, rest).mapInArrow(cut, "id long, start int, key long, who long, part binary")
    return strings.repartition("key").sortWithinPartitions("key").mapInArrow(sort, "id long, start int, n int")


def _one_by_one(docs: DataFrame, rest: DataFrame, windows: Windows, first_stays: bool) -> DataFrame:
    """Resolve single windows by their hashes, with sums formed before rows move."""
    def single(batches):
        for b, texts in in_pieces(batches, 2):
            symbols, begins, _ = windows.read(texts)
            hashes = Hashes(symbols)
            for i, strings in enumerate(b.column(3).to_pylist()):
                n = np.array([s["n"] for s in strings])
                take = lambda c: np.repeat(np.array([s[c] for s in strings], dtype=np.int64), n)
                start = take("start") + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = start + begins[i]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), b.column(0)[i].as_py())), pa.array(start, pa.int32()), pa.array(take("key")),
                     pa.array(hashes.of(at, at + windows.size).view(np.int64)), pa.array(take("who"))],
                    names=["id", "start", "key", "code", "who"])

    each = _with_strings(docs, rest).mapInArrow(single, "id long, start int, key long, code long, who long")
    groups = each.groupBy("key", "code").agg(F.min("who").alias("first"), F.count("*").alias("copies"))
    repeated = (F.col("who") > F.col("first")) if first_stays else F.col("copies") > 1
    return each.join(groups.where("copies > 1"), ["key", "code"]).where(repeated).select("id", "start", F.lit(1).alias("n"))


def with_repeats(docs: DataFrame, key: str, text: str, windows: Windows, first_stays: bool) -> DataFrame:
    """Rows (key, text, _repeats), the latter being the (start, n) of a text's repeated windows, NULL if it has none."""
    identity: Column = F.xxhash64(F.col(key), F.col(text), F.col(text).isNull())
    rank = F.coalesce(F.col(key).cast("long"), F.lit((1 << 63) - 1))
    bare = docs.select(identity.alias("id"), rank.alias("rank"), F.col(key).alias("key"), F.col(text).alias("text"))
    spans = repeated_windows(bare, windows, first_stays).groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("_repeats"))
    return bare.select("id", "key", "text").join(spans, "id", "left").select("key", "text", "_repeats")


def covered(spans: list[dict] | None, size: int, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in one of the windows."""
    edge = np.zeros(n + 1, dtype=np.int64)
    for s in spans or ():
        edge[s["start"]] += 1
        edge[s["start"] + s["n"] + size - 1] -= 1
    return np.cumsum(edge[:-1]) > 0
