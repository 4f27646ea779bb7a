"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into chunks that overlap, and each chunk is split into
pre-tokens on its own. A chunk that starts in the middle of a pre-token soon
falls into step with its predecessor: from the first boundary that both have in
their overlap, all further boundaries agree. The pieces between these meeting
points are encoded in parallel and their ids joined. Short texts are one piece.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fhirloom.llm.corpus import read_table, text_steps

#: How a text is split before byte pairs are merged; merges never cross a boundary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK = 1 << 16
OVERLAP = 1 << 10
#: Boundaries this close to the end of a cut text may depend on what follows.
_UNSURE = 4


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


@functools.lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> list[bytes]:
    table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    return [table.get(i, b"") for i in range(max(table) + 1)]


def _ranks(spark: SparkSession, path: str | None):
    """The rank file's content, sent to the executors once; it is a vocabulary, so its size is fixed."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoder(ranks, kept: list[str]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for step in text_steps(batches):
            ids = [
                encoding.encode_to_numpy(text or "", disallowed_special=()).astype(np.int32)
                for text in step.column("text").to_pylist()
            ]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*map(step.column, kept), lists], [*kept, "ids"])

    return encode


def _cutter(size: int, overlap: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches):
            for i, text in enumerate(step.column("text").to_pylist()):
                chunks = [text[start : start + size + overlap] for start in range(0, len(text), size)]
                same = pa.array([i] * len(chunks), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        step.column("row").take(same),
                        step.column("doc_id").take(same),
                        pa.array(range(len(chunks)), pa.int32()),
                        pa.array(chunks, pa.string()),
                    ],
                    ["row", "doc_id", "chunk", "text"],
                )

    return cut


def _boundaries(size: int, overlap: int):
    """Adds where pre-tokens end in a chunk's first ``overlap`` characters and past ``size``, counted in the whole text."""

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(SPLIT_PATTERN)
        kind = pa.list_(pa.int64())
        for step in text_steps(batches):
            heads, tails = [], []
            for i, text in zip(step.column("chunk").to_pylist(), step.column("text").to_pylist()):
                ends = np.array([0, *(m.end() for m in split.finditer(text))], np.int64)
                heads.append(ends[ends < overlap] + i * size)
                tails.append(ends[(ends >= size) & (ends <= len(text) - _UNSURE)] + i * size)
            yield pa.RecordBatch.from_arrays(
                [*step.columns, pa.array(heads, kind), pa.array(tails, kind)], [*step.schema.names, "head", "tail"]
            )

    return split_chunks


def _long_pieces(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """``row``, ``doc_id``, ``piece`` and ``text`` of long texts, cut where neighbouring chunks fall into step.

    If some pair of chunks has no boundary in common, the text stays one piece.
    """
    columns = f"row long, doc_id {texts.schema['doc_id'].dataType.simpleString()}, chunk int, text string"
    chunks = (
        texts.mapInArrow(_cutter(size, overlap), columns)
        .repartition("row", "chunk")
        .mapInArrow(_boundaries(size, overlap), f"{columns}, head array<long>, tail array<long>")
    )
    order = Window.partitionBy("row").orderBy("chunk")
    meeting = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    whole = Window.partitionBy("row")
    origin = F.col("chunk") * F.lit(size).cast("long")
    placed = (
        chunks.withColumn("start", F.when(F.col("chunk") == 0, F.lit(0).cast("long")).otherwise(meeting))
        .withColumn("end", F.lead("start").over(order))
        .withColumn("met", F.count("start").over(whole) == F.count("*").over(whole))
    )
    text = F.col("text")
    rest = F.coalesce("end", origin + F.length(text)) - F.col("start")
    part = F.when(F.col("met"), F.substr(text, (F.col("start") - origin + 1).cast("int"), rest.cast("int")))
    part = part.otherwise(F.substr(text, F.lit(1), F.lit(size)))
    return (
        placed.select("row", "doc_id", F.when(F.col("met"), F.col("chunk")).otherwise(0).alias("piece"), "chunk", part.alias("part"))
        .groupBy("row", "doc_id", "piece")
        .agg(F.array_sort(F.collect_list(F.struct("chunk", "part"))).alias("parts"))
        .select("row", "doc_id", "piece", F.array_join(F.col("parts.part"), "").alias("text"))
    )


def encode(documents: DataFrame, ranks_path: str | None = None, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) of every row; a null or empty text has no ids.

    ``ranks_path`` names a file of base64 tokens and ranks; by default the
    multilingual one in the folder TOKENIZER_DIR. No special tokens are used:
    their spelling in a text is ordinary text. Other columns are not read.
    """
    ranks = _ranks(documents.sparkSession, ranks_path)
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunk
    short = texts.where(~is_long).mapInArrow(_encoder(ranks, ["doc_id"]), f"doc_id {kind}, ids array<int>")
    # Rows are told apart by a number, since ids may repeat.
    rows = texts.where(is_long).withColumn("row", F.monotonically_increasing_id())
    kept = ["row", "doc_id", "piece"]
    pieces = _long_pieces(rows, chunk, overlap).mapInArrow(
        _encoder(ranks, kept), f"row long, doc_id {kind}, piece int, ids array<int>"
    )
    joined = pieces.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
    return short.union(joined.select("doc_id", F.flatten("parts.ids").alias("ids")))


def decode(encoded: DataFrame, ranks_path: str | None = None, keep_ids: bool = False) -> DataFrame:
    """``encoded`` with ``data``, the bytes of its tokens joined, in place of ``ids`` or beside them.

    Bytes rather than text, since ids cut from the middle of a text need not be
    whole characters. Null ids give no bytes; an unknown id is an error.
    """
    ranks = _ranks(encoded.sparkSession, ranks_path)
    kept = [c for c in encoded.columns if c != "data" and (keep_ids or c != "ids")]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _vocabulary(ranks.value).__getitem__
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                data = [b"".join(map(token, ids)) for ids in _lists(part.column("ids"))]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), pa.array(data, pa.binary())], [*kept, "data"])

    fields = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in kept)
    return encoded.mapInArrow(join, f"{fields}, data binary")


def _lists(column: pa.ListArray) -> Iterator[list[int]]:
    for value in column:
        yield value.values.to_numpy().tolist() if value.is_valid else []


def round_trip(documents: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Token count of every row, with digests of its ids and of the bytes they decode to.

    With ``keep_ids`` the ids themselves come too.
    """
    ids = F.col("ids")
    encoded = encode(documents).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        ids,
    )
    return decode(encoded, keep_ids=keep_ids).withColumn("decoded_sha256", F.sha2("data", 256)).drop("data")


def tokenize_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return round_trip(read_table(spark, sf_dir, "documents"))
