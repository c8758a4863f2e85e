"""Substring dedup by bytes: removes every string of 200 bytes that occurs more than once in the corpus.

Suffixes are ranked at sampled places, which depend only on the bytes around them, so equal strings are sampled alike. They
are first ranked by half of the length; those with a unique rank leave, and the others are compared over the
full length (see ``windows``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipledger.llm.windows import Windows, covered, read_bytes, with_repeats
from wipledger.llm.words import documents

BYTES = 200


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = BYTES) -> DataFrame:
    """Rows (key, n_bytes, n_removed, n_spans, kept): the remaining bytes as binary, since a cut may split a character.

    A NULL text counts as empty. Rows equal in key and text are copies of each other, so their long texts go entirely. Other columns are ignored.
    """
    windows = Windows(size, max(1, size // 2), read_bytes, "byte")

    def remove(batches):
        for b in batches:
            rows = []
            for value, spans in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                data = np.frombuffer((value or "").encode(), dtype=np.uint8)
                gone = covered(spans, size, len(data))
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
                rows.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            n, removed, runs, kept = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([b.column(0), *[pa.array(c, pa.int64()) for c in (n, removed, runs)], pa.array(kept, pa.binary())],
                                             names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    marked = with_repeats(docs.select(key, text), key, text, windows, first_stays=False)
    return marked.mapInArrow(
        remove, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many bytes lie in repeated strings, and a digest of the rest."""
    return remove_repeated_strings(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
