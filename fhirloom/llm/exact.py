"""Exact duplicates, found by comparing recipes of content-defined chunks.

Each text is cut where its own bytes say so, which makes equal texts, and equal
passages of long texts, fall into equal chunks. Every distinct chunk is moved once,
to make sure that its identifier stands for these bytes alone. A text is then known
by its recipe, the ordered identifiers of its chunks, and only recipes are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.llm.corpus import joined_bytes, read_table, stored, text_steps

#: Least and greatest bytes of a chunk, and the bits that must be zero at a cut: one place in 4096.
SHORTEST, LONGEST, CUT_BITS = 1 << 10, 1 << 16, 12
#: Bytes that decide on a cut; fewer than a chunk has, so that text before the chunk has no say.
WINDOW = 16
_FACTOR = 0x9E3779B1
_ID_BYTES = 16
_PIECE = 1 << 20


Identify = Callable[[memoryview, int], bytes]


def chunk_id(chunk: memoryview, seed: int) -> bytes:
    """16 bytes that stand for a chunk, others with each seed."""
    return xxhash.xxh3_128_digest(chunk, seed)


def _possible_cuts(data: np.ndarray) -> np.ndarray:
    """Positions after a window whose hash begins with zeros, in order."""
    found = []
    for start in range(0, len(data) - WINDOW + 1, _PIECE):
        hashes = data[start : start + _PIECE + WINDOW - 1].astype(np.uint32) + np.uint32(1)
        width, factor = 1, _FACTOR
        while width < WINDOW:  # two neighbouring windows make one of twice the width
            hashes = hashes[:-width] * np.uint32(factor) + hashes[width:]
            width, factor = width * 2, factor * factor % (1 << 32)
        found.append(np.flatnonzero(hashes >> np.uint32(32 - CUT_BITS) == 0) + start + WINDOW)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


@dataclass(frozen=True)
class _Cut:
    """Texts in lower case, one after another, where they and their chunks end, and how many chunks each has."""

    data: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray
    chunks: np.ndarray

    def ids(self, identify: Identify, seed: int) -> bytes:
        view, starts = memoryview(self.data), [0, *self.ends[:-1].tolist()]
        return b"".join(identify(view[a:b], seed) for a, b in zip(starts, self.ends.tolist()))


def _cut(texts: pa.Array) -> _Cut:
    data, offsets = joined_bytes(texts)
    data = np.where((data >= ord("A")) & (data <= ord("Z")), data | 0x20, data)
    possible = _possible_cuts(data)
    ends: list[int] = []
    chunks = np.zeros(len(texts), np.int64)
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        before = len(ends)
        while end - start > SHORTEST:
            at = np.searchsorted(possible, start + SHORTEST)
            start = min(end, start + LONGEST, int(possible[at]) if at < len(possible) else end)
            ends.append(start)
        if start < end:
            ends.append(end)
        chunks[i] = len(ends) - before
    return _Cut(data, offsets, np.array(ends, np.int64), chunks)


def _binary(data: bytes | np.ndarray, ends: np.ndarray) -> pa.Array:
    """Values that lie one after another in ``data``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _distinct_chunks(documents: DataFrame, identify: Identify, seed: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches):
            found = _cut(step.column("text"))
            ids = _binary(found.ids(identify, seed), _ID_BYTES * np.arange(1, len(found.ends) + 1))
            yield pa.RecordBatch.from_arrays([ids, _binary(found.data, found.ends)], ["id", "chunk"])

    return documents.select("text").mapInArrow(cut, "id binary, chunk binary").distinct()


def _verified_seed(documents: DataFrame, identify: Identify) -> int:
    """A seed under which no two different chunks of the documents share an identifier."""
    for seed in count():
        shared = _distinct_chunks(documents, identify, seed).groupBy("id").count().where("count > 1")
        if not shared.head(1):
            return seed
    raise AssertionError


def recipes(documents: DataFrame, identify: Identify = chunk_id) -> DataFrame:
    """``doc_id``, ``recipe`` and ``text_sha256`` of every row; recipes are equal where texts are.

    Letters A-Z count as lower case. A null text is empty, and has an empty recipe.
    """
    seed = _verified_seed(documents, identify)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches):
            found = _cut(step.column("text"))
            view, bounds = memoryview(found.data), found.offsets.tolist()
            digests = [sha256(view[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])]
            recipe = _binary(found.ids(identify, seed), _ID_BYTES * np.cumsum(found.chunks))
            yield pa.RecordBatch.from_arrays([step.column("doc_id"), recipe, pa.array(digests)], ["doc_id", "recipe", "text_sha256"])

    return documents.select("doc_id", "text").mapInArrow(write, f"doc_id {kind}, recipe binary, text_sha256 string")


def find_copies(documents: DataFrame, identify: Identify = chunk_id) -> DataFrame:
    """For every row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts, one with the largest ``doc_id`` stays, and ``keep_id``
    names it. A null ``doc_id`` is smaller than any other. Of repeated rows, one stays.
    """
    rows = stored(recipes(documents, identify).withColumn("row", F.monotonically_increasing_id()), "recipes")
    # Written, so that Spark can split a recipe that very many rows share when it joins.
    groups = stored(
        rows.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")),
        "recipe-groups",
    )
    return rows.join(groups, "recipe").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def distinct_texts(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stay, with their columns."""
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    kept = find_copies(documents).where("kept").select(F.col("doc_id").alias("_doc_id"), F.col("text_sha256").alias("_kept_digest"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_digest") == F.col("_kept_digest"))
    marked = documents.withColumn("_digest", F.sha2(text, 256))
    return marked.join(kept, same, "left_semi").dropDuplicates(["_digest"]).select(*documents.columns)


def find_copies_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are copies of which, to the byte but for capitals."""
    return find_copies(read_table(spark, sf_dir, "documents"))
