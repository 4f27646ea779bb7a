"""Remove text that already stood earlier in the corpus, to the byte.

A sparse suffix array finds the repeats. Sorting the suffixes at every byte would
multiply the corpus, so each string of ``LENGTH`` bytes is looked up through one
suffix inside it, chosen by the string's content alone: where its ``LEAD`` bytes
have the least hash. Equal strings choose equal suffixes, and neighbouring strings
mostly share one, so about one suffix in 35 bytes is kept, with a digest of the
*block* of text that its strings cover.

Suffixes are range-partitioned by sampled splitters on their leading bytes and
sorted in each partition, where equal blocks are neighbours. Of equal blocks only
the first can hold anything new. What is left are first blocks that share their
lead but not all of their text, and blocks at partition boundaries, which may have
an equal beyond; only their text is gathered and compared string by string.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fhirloom.llm.corpus import joined_bytes, read_table, stored, text_steps

#: Length of the repeats that are removed, and of the lead by which suffixes are chosen and sorted.
LENGTH = 100
LEAD = 24
#: Blocks with one lead that a task compares; more are dealt to several tasks, whose findings are then merged.
GROUP = 20_000

# A place is one number, ordered by text, then position: tag of the text, start, count of strings.
_COUNT_BITS, _START_BITS, _TAG_BITS = 8, 32, 23
_STEP = 1 << 18
_ONE, _TWO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BASE = 0xD6E8FEB86659FD93
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ONE
    return x ^ (x >> np.uint64(29))


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number; zeros follow the end."""
    value = np.zeros(len(data) + LEAD, np.uint64)
    value[: len(data)] = data
    for width in (1, 2, 4):
        value[:-width] = (value[:-width] << np.uint64(8 * width)) | value[width:]
    return value


def _least_ahead(value: np.ndarray, width: int) -> np.ndarray:
    """Least value among each position and the ``width`` - 1 after it."""
    n = len(value)
    padded = np.full((n // width + 2) * width, np.iinfo(value.dtype).max, value.dtype)
    padded[:n] = value
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    tables = []
    for base in (_BASE, inverse):
        table = np.full(1 << bits, base, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def _digests(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each stretch of ``data``, the same wherever its bytes stand."""
    up, down = _powers(int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return _mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def _blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, count of strings, text number and chosen suffix of every block."""
    n = len(data)
    eights = _eights(data)
    lead = eights[:n] * _TWO
    for k in range(8, LEAD, 8):
        lead = _mixed(lead) + eights[k : k + n] * _TWO
    lead = _mixed(lead)
    order = (lead & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    chosen = _least_ahead(order, LENGTH - LEAD + 1).astype(np.uint32)
    strings = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    fits = np.zeros(n + 1, np.int8)
    np.add.at(fits, offsets[:-1][strings > 0], 1)
    np.add.at(fits, (offsets[:-1] + strings)[strings > 0], -1)
    fits = np.cumsum(fits[:n], dtype=np.int8).astype(bool)
    new = fits.copy()
    new[1:] &= (chosen[1:] != chosen[:-1]) | ~fits[:-1]
    new[offsets[:-1][strings > 0]] = True
    start = np.flatnonzero(new)
    text = np.searchsorted(offsets, start, side="right") - 1
    limit = np.append(start[1:], n)
    count = np.minimum(limit, offsets[text] + strings[text]) - start
    return start, count, text, chosen[start].astype(np.int64), lead


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for step in text_steps(batches, limit=_STEP):
        data, offsets = joined_bytes(step.column("text"))
        if not len(data):
            continue
        start, count, text, suffix, lead = _blocks(data, offsets)
        block = _digests(data, start, start + count + LENGTH - 1)
        tag = step.column("tag").to_numpy()[text]
        place = (tag << (_START_BITS + _COUNT_BITS)) | ((start - offsets[text]) << _COUNT_BITS) | count
        # The first bytes themselves lead the sort; the hash of the whole lead settles what they leave open.
        first = np.zeros(len(suffix), np.uint64)
        for k in range(4):
            first = (first << np.uint64(8)) | data[suffix + k]
        key = (first << np.uint64(32)) | (lead[suffix] & np.uint64(0xFFFFFFFF))
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(block.view(np.int64)), step.column("doc_id").take(pa.array(text)), pa.array(place)],
            ["lead", "block", "doc_id", "place"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those whose block has an earlier equal, and first blocks that need a closer look (``open``)."""
    last = None  # the row before this batch
    waiting = None  # the latest first block, until the next one shows whether they share a lead
    previous_lead = None
    names = ["doc_id", "place", "lead", "open"]

    def rows(doc_id: pa.Array, place: np.ndarray, lead: np.ndarray, is_open: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([doc_id, pa.array(place), pa.array(lead), pa.array(np.full(len(place), is_open))], names)

    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()[0]
        lead, block, place = (table.column(c).to_numpy() for c in ("lead", "block", "place"))
        same = np.zeros(len(table), bool)
        same[1:] = (lead[1:] == lead[:-1]) & (block[1:] == block[:-1])
        doc = table.column("doc_id").dictionary_encode().indices.fill_null(-1).to_numpy()
        again = np.zeros(len(table), bool)  # the same place of the same text, from a repeated row
        again[1:] = same[1:] & (doc[1:] == doc[:-1]) & (place[1:] == place[:-1])
        fresh = np.arange(len(table)) >= (last is not None)
        gone = np.flatnonzero(same & ~again & fresh)
        yield rows(table.column("doc_id").take(pa.array(gone)), place[gone], lead[gone], False)
        first = np.flatnonzero(~same & fresh)
        if len(first):
            part = table.take(pa.array(first))
            shared = np.zeros(len(first), bool)
            shared[1:] = lead[first][1:] == lead[first][:-1]
            shared[:-1] |= shared[1:]
            if waiting is None:
                shared[0] = True
            else:
                meets = waiting.column("lead")[0].as_py() == int(lead[first[0]])
                shared[0] |= meets
                if meets or previous_lead:
                    yield rows(waiting.column("doc_id"), waiting.column("place").to_numpy(), waiting.column("lead").to_numpy(), True)
            ready = np.flatnonzero(shared[:-1])
            some = part.take(pa.array(ready))
            yield rows(some.column("doc_id"), some.column("place").to_numpy(), some.column("lead").to_numpy(), True)
            waiting, previous_lead = part.slice(len(part) - 1), bool(shared[-1])
        last = table.slice(len(table) - 1)
    if waiting is not None:
        yield rows(waiting.column("doc_id"), waiting.column("place").to_numpy(), waiting.column("lead").to_numpy(), True)


def _start(place: np.ndarray) -> np.ndarray:
    return (place >> _COUNT_BITS) & ((1 << _START_BITS) - 1)


def _texts_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each open block, from its document."""
    for step in text_steps(batches, limit=16 * _STEP):
        leads, parts, places, rows = [], [], [], []
        for i, (text, blocks) in enumerate(zip(step.column("text").to_pylist(), step.column("blocks"))):
            raw = text.encode()
            found = blocks.values
            place = found.field("place").to_numpy()
            for begin, size in zip(_start(place).tolist(), (place & 255).tolist()):
                parts.append(raw[begin : begin + size + LENGTH - 1])
            places.append(place)
            leads.append(found.field("lead"))
            rows += [i] * len(place)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays(leads), step.column("doc_id").take(pa.array(rows)), pa.array(np.concatenate(places)), pa.array(parts, pa.binary())],
                ["lead", "doc_id", "place", "part"],
            )


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that stood earlier among the blocks of one lead.

    Rows come sorted by lead, deal, document and place. ``known`` is true for
    strings with an earlier equal here; where a lead was dealt to several tasks,
    first strings are given too, with ``string`` to compare them by.
    """
    held: list[pa.RecordBatch] = []
    names = ["string", "doc_id", "place", "known"]

    def judged(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks().to_batches()[0]
        lead, deal, place = (table.column(c).to_numpy() for c in ("lead", "deal", "place"))
        count = place & 255
        ends = np.cumsum(count + LENGTH - 1)
        data = np.frombuffer(b"".join(table.column("part").to_pylist()), np.uint8)
        row = np.repeat(np.arange(len(count)), count)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = (ends - count - LENGTH + 1)[row] + nth
        string = _digests(data, at, at + LENGTH)
        group = _mixed(string ^ _mixed(lead[row].view(np.uint64) + deal[row].astype(np.uint64) * _TWO))
        order = np.argsort(group, kind="stable")
        known = np.zeros(len(row), bool)
        known[order[1:]] = group[order[1:]] == group[order[:-1]]
        # A repeated row holds the same string at the same place; it is no earlier text.
        number = table.column("doc_id").dictionary_encode().indices.fill_null(-1).to_numpy()
        twin = np.zeros(len(count), bool)
        twin[1:] = (number[1:] == number[:-1]) & (place[1:] == place[:-1]) & (lead[1:] == lead[:-1])
        known &= ~twin[row]
        begin = np.flatnonzero(known & np.concatenate([[True], ~known[:-1] | (row[1:] != row[:-1])]))
        stop = np.flatnonzero(known & np.concatenate([~known[1:] | (row[1:] != row[:-1]), [True]]))
        single = np.flatnonzero(~known & ~twin[row] & (deal[row] >= 0))
        which = np.concatenate([begin, single])
        size = np.concatenate([stop - begin + 1, np.ones(len(single), np.int64)])
        head = place[row[which]] & ~np.int64((1 << (_START_BITS + _COUNT_BITS)) - 1)
        new_place = head | ((_start(place[row[which]]) + nth[which]) << _COUNT_BITS) | size
        flags = np.arange(len(which)) < len(begin)
        keys = np.where(flags, _mixed(new_place.view(np.uint64)), string[which])
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), table.column("doc_id").take(pa.array(row[which])), pa.array(new_place), pa.array(flags)], names
        )

    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(len(b) for b in held) < GROUP:
            continue
        table = pa.Table.from_batches(held)
        keys = np.stack([table.column(c).to_numpy() for c in ("lead", "deal")])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        if len(cuts):
            yield judged(table.slice(0, int(cuts[-1])))
            held = table.slice(int(cuts[-1])).to_batches()
    if held:
        yield judged(pa.Table.from_batches(held))


def _removed(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal runs of bytes that the strings at these places cover."""
    place = place[np.argsort(_start(place), kind="stable")]
    start, end = _start(place), _start(place) + (place & 255) + LENGTH - 1
    reach = np.maximum.accumulate(end)
    first = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
    return start[first], reach[np.append(first[1:], len(place)) - 1]


def _same_text(left: tuple[str, str], right: tuple[str, str]) -> Column:
    return F.col(left[0]).eqNullSafe(F.col(right[0])) & (F.col(left[1]) == F.col(right[1]))


def repeats(documents: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``text`` and ``tag``, and ``cuts``: places whose strings stood earlier, or null.

    Earlier means in a row of smaller ``doc_id``, or further ahead in the same
    text. Rows that share a ``doc_id`` but not the text come in an arbitrary fixed
    order; rows equal in both count as one text. Texts shorter than ``LENGTH``
    bytes, and null, have no repeats. Other columns are not read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    tag = F.xxhash64("text").bitwiseAND(F.lit((1 << _TAG_BITS) - 1).cast("long"))
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), tag.alias("tag"))
    order = ["lead", "block", "doc_id", "place"]
    suffixes = texts.mapInArrow(_suffixes, f"lead long, block long, doc_id {kind}, place long")
    found = stored(
        suffixes.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_compare, f"doc_id {kind}, place long, lead long, open boolean"),
        "repeats",
    )
    tag_of = F.shiftright("place", _START_BITS + _COUNT_BITS)
    blocks = (
        found.where("open")
        .groupBy(F.col("doc_id").alias("_doc_id"), tag_of.alias("_tag"))
        .agg(F.collect_list(F.struct("lead", "place")).alias("blocks"))
    )
    large = found.where("open").groupBy("lead").agg(F.count("*").alias("n")).where(F.col("n") > GROUP)
    deal = F.when(F.col("n").isNull(), -1).otherwise(F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / GROUP) + 1))
    group = ["lead", "deal", "doc_id", "place"]
    strings = (
        texts.join(blocks, _same_text(("doc_id", "tag"), ("_doc_id", "_tag")))
        .select("doc_id", "text", "blocks")
        .mapInArrow(_texts_of_blocks, f"lead long, doc_id {kind}, place long, part binary")
        .join(large, "lead", "left")
        .select("lead", deal.cast("long").alias("deal"), "doc_id", "place", "part")
        .repartition("lead", "deal")
        .sortWithinPartitions(*group)
        .mapInArrow(_resolve, f"string long, doc_id {kind}, place long, known boolean")
    )
    earlier = F.row_number().over(Window.partitionBy("string").orderBy("known", "doc_id", "place")) > 1
    resolved = strings.withColumn("_earlier", earlier).where("known or _earlier").select("doc_id", "place")
    cuts = (
        found.where("not open").select("doc_id", "place").union(resolved)
        .groupBy(F.col("doc_id").alias("_doc_id"), tag_of.alias("_tag"))
        .agg(F.collect_list("place").alias("cuts"))
    )
    return texts.join(cuts, _same_text(("doc_id", "tag"), ("_doc_id", "_tag")), "left").select("doc_id", "text", "cuts")


def without_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept`` (the other bytes) of every row.

    ``kept`` is binary, since a cut may fall inside a character.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches, limit=16 * _STEP):
            rows = []
            for text, cuts in zip(step.column("text").to_pylist(), step.column("cuts")):
                raw = text.encode()
                if not cuts.is_valid:
                    rows.append((len(raw), 0, 0, raw))
                    continue
                start, end = _removed(cuts.values.to_numpy())
                edges = zip([0, *end.tolist()], [*start.tolist(), len(raw)])
                rows.append((len(raw), int((end - start).sum()), len(start), b"".join(raw[a:b] for a, b in edges)))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [step.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return repeats(documents).mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the text that stood earlier, as counts and a digest."""
    return without_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
