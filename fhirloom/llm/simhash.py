"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Two fingerprints that differ in at most ``distance`` bits must, when the bits are
dealt into m partitions with thresholds that sum to ``distance - m + 1``, agree
within its threshold in at least one partition (the generalised pigeonhole
principle). Correlated bits go into the same partition, which leaves the others
more selective, and dynamic programming allots the thresholds with the fewest
expected candidates. Fingerprints that meet in a partition are then compared in
full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb, inf

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.llm.components import components
from fhirloom.llm.corpus import read_table, stored, text_steps

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
#: Fingerprints of one bucket that a task compares at a time; larger buckets are cut into pairs of blocks.
BLOCK = 4096
#: Cost of one bucket entry, which is shuffled, against one comparison of two fingerprints.
_ENTRY_COST = 20.0
#: Buckets up to this size are compared in one step.
_SMALL = 256


def _majority(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text's run of hashes, the bits set in over half of them; zero for an empty run."""
    sizes = np.diff(offsets)
    blocks = -(-sizes // 255)  # so many hashes at most that eight counters fit side by side in one word
    filled = np.flatnonzero(blocks)
    first = np.cumsum(blocks) - blocks
    starts = np.repeat(offsets[:-1] - 255 * first, blocks) + 255 * np.arange(blocks.sum())
    result = np.zeros(len(sizes), np.uint64)
    if not len(filled):
        return result
    counts = np.zeros((len(filled), 8, 8), np.int64)
    for k in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(k)) & np.uint64(0x0101010101010101), starts)
        counts[:, :, k] = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), first[filled], axis=0, dtype=np.int64)
    chosen = counts.reshape(-1, BITS) * 2 > sizes[filled, None]
    result[filled] = np.packbits(chosen, axis=1, bitorder="little").view("<u8")[:, 0]
    return result


def _shingle_hashes(text: str | None, width: int) -> np.ndarray:
    words = (text or "").encode().lower().split()
    if len(words) > width:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    else:
        shingles = iter([b" ".join(words)] if words else [])
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every row.

    Words are runs between ASCII white space with A-Z in lower case. A text of
    fewer words than a shingle has one shingle; one without words, or null, has
    fingerprint zero.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches):
            parts = [_shingle_hashes(t, shingle_words) for t in step.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, parts)])
            found = _majority(np.concatenate(parts), offsets)
            yield pa.RecordBatch.from_arrays([step.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each two bits are set together."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        values = batch.column(0).to_numpy().astype("<i8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total += bits.T @ bits
    yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(total.ravel())], ["cell", "n"])


def _grouped(together: np.ndarray, n: int, count: int) -> list[list[int]]:
    """Deal the bits into ``count`` groups of equal size, each grown by the bit most correlated with it."""
    p = np.diag(together) / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(together / n - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for i in range(count):
        size = len(free) // (count - i)
        group = [min(free, key=lambda b: (-sum(related[b][sorted(free - {b})]), b))]
        free -= set(group)
        while len(group) < size:
            best = min(free, key=lambda b: (-related[b][group].sum(), b))
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def _agreement(p: np.ndarray, group: list[int], most: int) -> list[float]:
    """Chance that two fingerprints differ in at most 0, 1, ... ``most`` bits of a group."""
    chance = np.zeros(most + 1)
    chance[0] = 1.0
    for b in group:
        differs = 2 * p[b] * (1 - p[b])
        chance[1:] = chance[1:] * (1 - differs) + chance[:-1] * differs
        chance[0] *= 1 - differs
    return list(np.cumsum(chance))


def plan(together: np.ndarray, n: int, distance: int = DISTANCE) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, at the least expected cost; a group whose threshold is -1 is left out."""
    n = max(n, 1)
    p = np.diag(together) / n
    best: tuple[float, list[tuple[list[int], int]]] = (inf, [])
    for count in range(1, distance + 2):
        groups = _grouped(together, n, count)
        spare = distance - count + 1
        # At each group: the cheapest thresholds so far for every sum of threshold + 1.
        cheapest: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            near = _agreement(p, group, distance)
            following: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in cheapest.items():
                for t in range(-1, spare + count - used):
                    more = 0.0 if t < 0 else n * comb(len(group), t) * _ENTRY_COST + n * n / 2 * near[t]
                    if cost + more < following.get(used + t + 1, (inf,))[0]:
                        following[used + t + 1] = (cost + more, [*chosen, t])
            cheapest = following
        cost, chosen = cheapest[spare + count]
        if cost < best[0]:
            best = (cost, [(g, t) for g, t in zip(groups, chosen) if t >= 0])
    return best[1]


def _masks(groups: list[tuple[list[int], int]]) -> list[int]:
    """A mask for each choice of bits that a group may differ in: what it keeps must agree."""
    masks = []
    for group, threshold in groups:
        for without in combinations(group, threshold):
            value = sum(1 << b for b in group if b not in without)
            masks.append(value - (1 << BITS) if value >> (BITS - 1) else value)
    return masks


def _forest(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Edges that join all values linked directly or through others, one fewer than values in each component."""
    edges: list[tuple[int, int]] = []
    free = values.view(np.uint64)  # the bits of a negative number are counted without its sign
    if len(free) <= _SMALL and (np.bitwise_count(free[:, None] ^ free[None, :]) <= distance).sum() == len(free):
        return edges
    while len(free) > 1:
        root, free, front = free[0], free[1:], [free[0]]
        while front and len(free):
            near = np.bitwise_count(free ^ front.pop()) <= distance
            found, free = free[near], free[~near]
            front.extend(found)
            edges.extend((x, int(root.view(np.int64))) for x in found.view(np.int64).tolist())
    return edges


def links(values: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges (``node``, ``root``) that connect all of the distinct ``fingerprint`` values within ``distance`` of each other.

    Not every pair is given, only enough to keep linked values connected. A
    bucket of more than ``BLOCK`` values is compared as pairs of blocks in
    separate tasks.
    """
    n = values.count()
    cells = values.select("fingerprint").mapInArrow(_pair_counts, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    together = np.zeros(BITS * BITS)
    for row in cells.collect():
        together[row.cell] = row.n
    masks = _masks(plan(together.reshape(BITS, BITS), n, distance))
    entries = values.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("part", "kept"),
    )
    counts = entries.groupBy("part", "kept").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    placed = (
        entries.join(counts, ["part", "kept"])
        .select("part", "kept", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
        .select("part", "kept", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    bucket = ["part", "kept", "low", "high"]

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, open_values = None, []

        def result(edges: list[tuple[int, int]]) -> pa.RecordBatch:
            table = np.array(edges, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["node", "root"])

        for batch in batches:
            if not len(batch):
                continue
            keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in bucket], axis=1)
            found = batch.column("fingerprint").to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            edges: list[tuple[int, int]] = []
            for start, part in zip([0, *cuts], np.split(found, cuts)):
                key = tuple(keys[start])
                if key != open_key:
                    if open_values:
                        edges += _forest(np.concatenate(open_values), distance)
                    open_key, open_values = key, []
                open_values.append(part)
            yield result(edges)
        if open_values:
            yield result(_forest(np.concatenate(open_values), distance))

    return placed.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(connect, "node long, root long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of
    at most ``distance`` differing bits, its own included.
    """
    marked = stored(fingerprints(documents, shingle_words), "simhash")
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(links(values, distance))
    placed = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    classes = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    by_value = placed.join(classes, "root").select("fingerprint", "component_id")
    return marked.join(by_value, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def distinct_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row of ``documents`` for each group of near-duplicates: that of the smallest ``doc_id``.

    A null ``doc_id`` comes after all others. Texts that share a ``doc_id`` are
    told apart by their hash, and each stays unless it duplicates another.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("text_key"))
    grouped = near_duplicates(documents.select(key.alias("doc_id"), "text"), shingle_words, distance)
    firsts = grouped.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct()
    return documents.withColumn("_key", key).join(firsts, "_key", "left_semi").dropDuplicates(["_key"]).select(*documents.columns)


def near_duplicate_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
