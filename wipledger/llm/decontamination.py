"""Benchmark decontamination: find passages of documents within a small edit distance of a benchmark item.

A window of a document and an item are both lists of words. The CGK embedding walks over each list and, at every step, a
random function of the current word decides whether to move on; lists at a small edit distance then agree in most steps.
Each repetition draws its own functions and compares a few steps (bit sampling), and the number of repetitions
follows from the recall wanted. Pairs that agree are verified with the exact edit distance.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.words import documents

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
SIMILARITY = 0.75
SAMPLED = 4
# Share of steps in which two lists at the largest distance still agree, at least.
AGREEMENT = 0.5
# Words of an item that are embedded together, at most.
PART = 60
# The index of a block of items travels with the tasks; this bounds it to some 20 MB beside the items' words.
PARTS_AT_ONCE = 20_000
LETTERS_AT_ONCE = 8_000_000


def edit_distance(item: list[int], window: list[int]) -> tuple[int, int, int]:
    """The fewest word edits between ``item`` and any part of ``window``, and where that part starts and ends."""
    # Each number holds an edit count and, below it, the start; so the least one has the fewest edits, then the first start.
    edit, words = len(window) + 1, np.array(window, dtype=np.int64)
    row = np.arange(len(window) + 1)
    inserted = row * edit
    for word in item:
        new = row + edit
        new[1:] = np.minimum(new[1:], row[:-1] + edit * (words != word))
        row = np.minimum.accumulate(new - inserted) + inserted
    edits, start = np.divmod(row, edit)
    end = int(np.argmin(edits * (edit + len(item)) + np.abs(np.arange(len(row)) - start - len(item))))
    return int(edits[end]), int(start[end]), end


class ItemIndex:
    """Sampled embeddings of a bounded block of benchmark items.

    After an edit, two walks need a while to meet again, so long lists at a fixed share of edits hardly agree. Long items are
    therefore embedded in parts of up to ``PART`` words. At least one part has no larger share of edits than the item as a whole.
    """

    def __init__(self, items: list[tuple[int, list[str]]], similarity: float, recall: float) -> None:
        self.similarity = similarity
        self.ids: dict[str, int] = {}
        self.keys = [key for key, _ in items]
        self.items = [[self.ids.setdefault(w, len(self.ids) + 1) for w in words] for _, words in items]
        rng = np.random.default_rng(7)
        # Every word has a random number, and every step of a walk a random factor; the top bit of their product is the move.
        self.numbers = rng.integers(1, 2**32, len(self.ids) + 1, dtype=np.uint32)
        by_length = defaultdict(list)
        for item, tokens in enumerate(self.items):
            for first, end in item_parts(len(tokens)):
                # Windows come in lengths a tenth apart; a part is embedded up to the next smaller one.
                by_length[min(end - first, math.ceil(1.1 ** math.floor(math.log(end - first, 1.1))))].append((item, first, end))
        self.pairs = np.unique([a * (len(self.ids) + 1) + b for t in self.items for a, b in zip(t, t[1:])] or [-1])
        self.allowed = {n: max(self.edits(end - first) for _, first, end in parts) for n, parts in by_length.items()}
        self.repetitions = math.ceil(math.log(1 - recall) / math.log(1 - AGREEMENT ** SAMPLED))
        self.factors = rng.integers(0, 2**32, (self.repetitions, 2 * PART), dtype=np.uint32) | np.uint32(1)
        self.parts, self.steps, self.tables = dict(by_length), {}, {}
        for length, parts in by_length.items():
            # Early steps compare words near the start, late ones words near the end; the sample covers both.
            self.steps[length] = np.sort(rng.integers(0, 2 * length, (self.repetitions, SAMPLED)), axis=1)
            tokens = np.array([self.items[item][first:first + length] for item, first, _ in parts], dtype=np.int64)
            flat = self.numbers[np.concatenate([tokens.ravel(), np.zeros(2 * length, dtype=np.int64)])]
            starts = np.arange(len(parts)) * length
            for r in range(self.repetitions):
                codes = self.codes(flat, starts, length, r)
                order = np.argsort(codes, kind="stable")
                self.tables[length, r] = codes[order], order

    def edits(self, length: int) -> int:
        return math.floor((1 - self.similarity) * length)

    def codes(self, numbers: np.ndarray, starts: np.ndarray, length: int, repetition: int) -> np.ndarray:
        """A number for each window that stands for the words met in the sampled steps of its walk.

        ``numbers`` goes on for twice ``length`` behind the last window, as a walk may leave its window; it then never comes back.
        """
        at, end, code = starts.copy(), starts + length, np.zeros(len(starts), dtype=np.uint64)
        wanted = self.steps[length][repetition].tolist()
        for step in range(wanted[-1] + 1):
            word = numbers.take(at)
            if step in wanted:
                met = np.where(at < end, word, np.uint32(0))
                for _ in range(wanted.count(step)):
                    code = code * np.uint64(1_000_003) + met
            at += word * self.factors[repetition, step] >> np.uint32(31)
        return code

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, first word, end word, edits) for each item near a passage of a text, at its best place."""
        lists = [list(map(self.ids.get, found, repeat(0))) for found in (_WORD.findall(text.lower()) for text in texts)]
        begins = np.cumsum([0] + [len(x) for x in lists])
        tokens = np.fromiter(chain.from_iterable(lists), dtype=np.int64, count=begins[-1])
        if not len(tokens) or not self.items:
            return
        pair = tokens[:-1] * (len(self.ids) + 1) + tokens[1:]
        known = np.concatenate([[0], np.cumsum(np.isin(pair, self.pairs)), [0]])
        known[-1] = known[-2]
        numbers = self.numbers[np.concatenate([tokens, np.zeros(2 * PART, dtype=np.int64)])]
        near = defaultdict(set)
        for length, parts in self.parts.items():
            starts = np.arange(len(tokens))
            # An edit changes two pairs of neighbours at most, so a window near a part holds at least this many of its pairs.
            held = known[np.minimum(starts + length - 1, len(tokens) - 1)] - known[starts]
            starts = starts[held >= length - 1 - 2 * self.allowed[length]]
            for r in range(self.repetitions) if len(starts) else ():
                codes, order = self.tables[length, r]
                found = self.codes(numbers, starts, length, r)
                low = np.searchsorted(codes, found)
                for i in np.flatnonzero(codes[np.minimum(low, len(codes) - 1)] == found).tolist():
                    text = int(np.searchsorted(begins, starts[i], side="right")) - 1
                    for part in order[low[i]:np.searchsorted(codes, found[i], side="right")].tolist():
                        item, first, _ = parts[part]
                        near[text, item].add(int(starts[i] - begins[text]) - first)
        for (text, number), places in near.items():
            item, best, seen = self.items[number], None, -math.inf
            allowed = self.edits(len(item))
            for place in sorted(places):
                if place <= seen:
                    continue
                # The item starts at most ``allowed`` words from its candidate. Candidates close behind this one are covered too.
                first, seen = max(0, place - allowed), place + allowed
                edits, start, end = edit_distance(item, lists[text][first:max(0, seen + len(item) + 2 * allowed)])
                if edits <= allowed and (best is None or edits < best[4]):
                    best = (text, self.keys[number], first + start, first + end, edits)
            if best:
                yield best


def item_parts(length: int) -> list[tuple[int, int]]:
    """Where the parts of an item start and end: as few as possible, of nearly equal length."""
    n = math.ceil(length / PART)
    return [(length * i // n, length * (i + 1) // n) for i in range(n)]


def item_blocks(rows: Iterable[tuple[int, str]]) -> Iterator[list[tuple[int, list[str]]]]:
    """Items with their words, in blocks of at most ``PARTS_AT_ONCE`` parts; only a longer item has a larger block, its own."""
    block, size = [], 0
    for key, text in rows:
        words = _WORD.findall(text.lower())
        parts = len(item_parts(len(words)))
        if block and size + parts > PARTS_AT_ONCE:
            yield block
            block, size = [], 0
        if words:
            block.append((key, words))
            size += parts
    if block:
        yield block


def text_runs(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Where runs of texts start and end that hold at most ``LETTERS_AT_ONCE`` characters, or one longer text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > LETTERS_AT_ONCE:
            yield first, i
            first, size = i, 0
        size += len(text)
    if texts:
        yield first, len(texts)


def benchmark_matches(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                      similarity: float = SIMILARITY, recall: float = 0.95) -> DataFrame:
    """Rows (key, item_id, first_word, end_word, edits): a passage of the document that resembles a benchmark item.

    Case is ignored. A passage counts if it takes at most a quarter as many word edits as the item has words. Items are read in
    blocks of a bounded size, and each block passes over all documents. Different texts under one item_id are sought apart. Documents and items that are NULL or have no
    words match nothing; repeated rows give repeated results; other columns are ignored.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, item_id long, first_word long, end_word long, edits long"

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                texts = [x or "" for x in b.column(1).to_pylist()]
                for at, end in text_runs(texts):
                    found = list(zip(*index.matches(texts[at:end])))
                    if found:
                        yield pa.RecordBatch.from_arrays(
                            [b.column(0).slice(at).take(pa.array(found[0])), *[pa.array(c, pa.int64()) for c in found[1:]]],
                            names=[key, "item_id", "first_word", "end_word", "edits"])
        return run

    narrow, result = docs.select(key, text), docs.sparkSession.createDataFrame([], schema)
    rows = items.select("item_id", "text").where("item_id is not null and text is not null").distinct().toLocalIterator()
    for block in item_blocks(rows):
        result = result.unionByName(narrow.mapInArrow(search(ItemIndex(block, similarity, recall)), schema))
    return result


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that resembles a benchmark item."""
    return benchmark_matches(documents(spark, data_dir), spark.read.parquet(os.path.join(data_dir, "benchmark.parquet")))
