"""Substring dedup by words: removes passages that an earlier document already holds.

Every window of 50 words is compared with all others by super-k-mer partitioning (see ``windows``). A word goes if a
window that covers it also starts in a document with a smaller key, so the first document keeps the passage.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.windows import Windows, covered, read_words, with_repeats
from wipledger.llm.words import documents

WORDS = 50


def remove_known_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = WORDS) -> DataFrame:
    """Rows (key, n_words, n_removed, kept): the kept words joined by blanks.

    A NULL or empty text has no words. Rows with equal keys keep shared passages, and NULL keys come last. Other columns are ignored.
    """
    windows = Windows(size, max(1, size // 2), read_words, "word")

    def remove(batches):
        for b in batches:
            rows = []
            for value, spans in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                data = (value or "").encode()
                _, _, places = read_words([data])
                gone = covered(spans, size, places.shape[1])
                rows.append((len(gone), int(gone.sum()), b" ".join(data[x:y] for x, y in places[:, ~gone].T.tolist()).decode()))
            n, removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=[key, "n_words", "n_removed", "kept"])

    marked = with_repeats(docs.select(key, text), key, text, windows, first_stays=True)
    return marked.mapInArrow(
        remove, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, n_removed long, kept string")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words repeat an earlier document, and a digest of the rest."""
    return remove_known_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
