"""How the sources of a language differ in their wording.

The terms that enough documents of a language use make up its vocabulary. It is kept
as a minimal acyclic transducer, which shares the beginnings and the ends of terms
and turns each term into its place in the sorted vocabulary. All text then streams
through it, term by term, to count what every source uses. Equal places in a report
go by that number, so that terms themselves need not be compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fhirloom.llm.corpus import joined_bytes, read_table, stored, text_steps
from fhirloom.llm.ordering import running_totals

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Terms in one transducer. A larger vocabulary is cut into several, and text is read once for each.
BLOCK_TERMS = 1 << 20
#: Counts, and terms found, that a task holds before it passes them on.
HELD, HELD_TERMS = 1 << 19, 1 << 22
#: Ends the name of a language before a term; no term has this byte.
_END = b"\0"
_LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Letters and characters beyond ASCII as themselves, A-Z in lower case; all others as a space.
_TERM_BYTES = bytes((b + 32 if 65 <= b <= 90 else b) if _LETTER[b] else 32 for b in range(256))


@dataclass(frozen=True)
class Transducer:
    """Transitions, sorted by state and byte, and the states that end a term.

    A term's place is the sum of ``skips`` on its way: each holds how many terms
    end in the state or leave it by a smaller byte.
    """

    keys: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    final: np.ndarray
    start: int

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which transitions exist, where they lead, and what they skip."""
        wanted = (states << 8) | symbols
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return self.keys[at] == wanted, self.targets[at], self.skips[at]

    def enter(self, prefix: bytes) -> tuple[int, int]:
        """State and place after ``prefix``, or -1 where no term begins with it."""
        state, place = self.start, 0
        for symbol in prefix:
            known, target, skip = self.step(np.array([state]), np.array([symbol]))
            if not known[0]:
                return -1, 0
            state, place = int(target[0]), place + int(skip[0])
        return state, place


def build_transducer(terms: Iterable[bytes]) -> Transducer:
    """The smallest acyclic transducer of distinct terms, given in ascending order.

    Once a term leaves the way of the one before it, nothing more can be added to
    what lay beyond, so those states are final, and a state equal to an earlier one
    is replaced by it.
    """
    known: dict[tuple, int] = {}
    ends: list[int] = []  # how many ends can be reached from each finished state
    way: list[list] = [[0]]  # states of the latest term: whether a term ends there, then its finished transitions
    last = b""

    def finish(depth: int) -> None:
        while len(way) > depth + 1:
            state = tuple(way.pop())
            if state not in known:
                known[state] = len(ends)
                ends.append(state[0] + sum(ends[target] for _, target in state[1:]))
            way[-1].append((last[len(way) - 1], known[state]))

    for term in terms:
        shared = len(commonprefix([last, term]))
        finish(shared)
        way.extend([0] for _ in term[shared:])
        way[-1][0] = 1
        last = term
    finish(0)
    states = [*known, tuple(way[0])]
    moves = []
    for number, (skipped, *following) in enumerate(states):
        for symbol, target in following:
            moves.append((number << 8 | symbol, target, skipped))
            skipped += ends[target]
    keys, targets, skips = np.array(moves, np.int64).reshape(-1, 3).T.copy()
    return Transducer(keys, targets, skips, np.array([s[0] for s in states], bool), len(known))


def places(transducer: Transducer, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Place of each term ``data[start:end]``, or -1; ``entries`` has the state and place from which each sets out.

    All terms take their next step together.
    """
    result = np.full(len(starts), -1)
    states, found = entries[:, 0], entries[:, 1]
    alive = np.flatnonzero(states >= 0)
    states, found, at, end = states[alive], found[alive], starts[alive], ends[alive]
    while len(alive) and len(transducer.keys):
        known, states, skips = transducer.step(states, data[at])
        found = found + skips
        done = known & (at + 1 == end)
        ended = done & transducer.final[states]
        result[alive[ended]] = found[ended]
        on = known & ~done
        states, found, at, end, alive = states[on], found[on], at[on] + 1, end[on], alive[on]
    return result


def _plain(documents: DataFrame) -> DataFrame:
    """Text, language and source, with nulls as empty."""
    return documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of its documents a language uses each term."""
    held: defaultdict[str, Counter] = defaultdict(Counter)

    def release() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), terms, pa.array(counts.values(), pa.int64())], ["lang", "term", "n"])
        held.clear()

    for step in text_steps(batches):
        for lang, text in zip(step.column("lang").to_pylist(), step.column("text").to_pylist()):
            held[lang].update(set(text.encode().translate(_TERM_BYTES).split()))
        if sum(map(len, held.values())) > HELD:
            yield from release()
    yield from release()


def vocabulary(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang`` and ``term`` of all terms in at least ``least`` documents of a language, with their ``place`` in order."""
    counts = _plain(documents).select("lang", "text").mapInArrow(_document_counts, "lang string, term string, n long")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term", F.lit(1).alias("_one"))
    # The order of whole keys, in which a language may be the beginning of another.
    order = F.encode(F.concat("lang", F.lit("\0"), "term"), "UTF-8")
    ordered = running_totals(kept.withColumn("_key", order), [F.col("_key")], "_one", None, "vocabulary")
    return ordered.select("lang", "term", F.col("before").alias("place"))


def _transducers(terms: DataFrame) -> DataFrame:
    """One row for each block of the vocabulary, with its transducer."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, keys = None, []

        def result() -> pa.RecordBatch:
            made = build_transducer(keys)
            arrays = (made.keys, made.targets, made.skips, made.final)
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([made.start]), *[pa.array([a.tobytes()], pa.binary()) for a in arrays]],
                ["block", "start", "keys", "targets", "skips", "final"],
            )

        for batch in batches:
            for number, lang, term in zip(*(batch.column(c).to_pylist() for c in ("block", "lang", "term"))):
                if number != block:
                    if keys:
                        yield result()
                    block, keys = number, []
                keys.append(lang.encode() + _END + term.encode())
        if keys:
            yield result()

    blocks = terms.withColumn("block", F.floor(F.col("place") / BLOCK_TERMS)).repartition("block").sortWithinPartitions("block", "place")
    return blocks.select("block", "lang", "term").mapInArrow(
        build, "block long, start long, keys binary, targets binary, skips binary, final binary"
    )


def recount(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``place`` and ``n``: how often each source uses each term of its language's vocabulary."""
    spark = documents.sparkSession
    made = stored(_transducers(terms), "transducers")
    plain = _plain(documents)
    schema = "lang string, source string, place long, n long"
    parts = spark.createDataFrame([], schema)
    for block in range(made.count()):
        row = made.where(F.col("block") == block).first()
        arrays = [np.frombuffer(row[c], np.int64) for c in ("keys", "targets", "skips")]
        sent = spark.sparkContext.broadcast(Transducer(*arrays, np.frombuffer(row["final"], bool), row["start"]))
        parts = parts.union(plain.mapInArrow(_counter(sent, block * BLOCK_TERMS), schema))
    return parts.groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))


def _counter(sent, offset: int):
    """Counts the terms of one transducer, by language and source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = sent.value
        entries: dict[str, tuple[int, int]] = {}
        groups: dict[tuple[str, str], int] = {}
        held: list[np.ndarray] = []

        def result() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
            group, place = np.divmod(codes, BLOCK_TERMS)
            names = [pa.array([pair[k] for pair in groups], pa.string()).take(pa.array(group)) for k in (0, 1)]
            held.clear()
            return pa.RecordBatch.from_arrays([*names, pa.array(place + offset), pa.array(n)], ["lang", "source", "place", "n"])

        for step in text_steps(batches):
            data, offsets = joined_bytes(step.column("text"))
            letter = np.concatenate([[False], _LETTER[data], [False]])
            apart = np.zeros(len(data) + 1, bool)
            apart[offsets] = True  # terms do not go on from one text into the next
            starts = np.flatnonzero(letter[1:-1] & (~letter[:-2] | apart[:-1]))
            ends = np.flatnonzero(letter[1:-1] & (~letter[2:] | apart[1:])) + 1
            data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
            langs, sources = step.column("lang").to_pylist(), step.column("source").to_pylist()
            for lang in set(langs) - entries.keys():
                entries[lang] = transducer.enter(lang.encode() + _END)
            group = np.array([groups.setdefault(pair, len(groups)) for pair in zip(langs, sources)], np.int64)
            text = np.searchsorted(offsets, starts, side="right") - 1
            found = places(transducer, data, starts, ends, np.array([entries[x] for x in langs], np.int64)[text])
            held.append((group[text] * BLOCK_TERMS + found)[found >= 0])
            if sum(map(len, held)) > HELD_TERMS:
                yield result()
        yield result()

    return count


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """One more than the billionths, rounded down, that ``n`` is of ``total``; digit groups keep large counts exact."""
    result = np.zeros_like(n + total)
    for _ in range(3):
        digits, n = np.divmod(n * 1000, total)
        result = result * 1000 + digits
    return result + 1


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _comparer(top: int):
    """Compares sources over one part of the vocabulary.

    For every two sources of a language it gives the sum of their differences, and for
    every source the ``top`` terms that it uses most beyond its language.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        best: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                part = batch.filter(pc.equal(langs.indices, code))
                bases = np.array(part.column("bases")[0].as_py(), np.int64)
                held, place = part.column("held"), part.column("place").to_numpy()
                number, n = (held.flatten().field(k).to_numpy() for k in (0, 1))
                used = np.zeros((len(part), len(bases)), np.int64)
                used[np.repeat(np.arange(len(part)), pc.list_value_length(held)), number] = n
                usual = shares(used.sum(axis=1) + 2, part.column("lang_base").to_numpy())
                share = shares(used + 2, bases)
                total = sums.setdefault(lang, np.zeros((len(bases), len(bases)), np.int64))
                for i in range(len(bases)):
                    total[i] += _differences(share[:, i : i + 1], share).sum(axis=0)
                    own = np.flatnonzero((used[:, i] > 0) & (share[:, i] > usual))
                    found = np.stack([-_differences(share[own, i], usual[own]), place[own]], axis=1)
                    found = np.concatenate([best.get((lang, i), found[:0]), found])
                    best[lang, i] = found[np.lexsort(found.T[::-1])[:top]]
        rows = [(lang, i, other, None, value) for lang, total in sums.items() for (i, other), value in np.ndenumerate(total)]
        rows += [(lang, i, None, place, -value) for (lang, i), found in best.items() for value, place in found.tolist()]
        kinds = [pa.string(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)], ["lang", "number", "other", "place", "value"]
        )

    return compare


def audit(documents: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from 1 for each source and part.

    Part ``pair`` has every other source of the language, with the sum over all terms
    of how much their shares differ. Part ``term`` has the ``top`` terms that the source
    uses more than its language does. Null texts, languages and sources count as empty
    ones; repeated rows count each time. A language without a vocabulary has pairs of
    value 0. There is one row for each pair of sources, so there should not be more
    sources than such a report is useful for.
    """
    terms = vocabulary(documents, least)
    counts = stored(recount(documents, terms), "term-counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = terms.groupBy("lang").agg((2 * F.count("*")).alias("spare"))
    everyone = _plain(documents).select("lang", "source").distinct()
    spare = F.coalesce("spare", F.lit(0))
    sources = stored(
        everyone.join(totals, ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), spare.alias("spare"))
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1),
        "sources",
    )
    base = F.greatest(F.col("total") + F.col("spare"), F.lit(1))
    langs = sources.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("number", base.alias("base")))).getField("base").alias("bases"),
        (F.sum("total") + F.max("spare")).alias("lang_base"),
    )
    by_term = (
        counts.join(sources.select("lang", "source", "number"), ["lang", "source"])
        .groupBy("lang", "place")
        .agg(F.collect_list(F.struct("number", "n")).alias("held"))
        .join(langs, "lang")
    )
    found = stored(
        by_term.select("lang", "place", "held", "bases", "lang_base").mapInArrow(
            _comparer(top), "lang string, number long, other long, place long, value long"
        ),
        "comparisons",
    )

    sums = found.where("other is not null").groupBy("lang", "number", "other").agg(F.sum("value").alias("value"))
    others = sources.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    pairs = (
        sources.join(others, "lang")
        .where("number != other")
        .join(sums, ["lang", "number", "other"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    )

    best = (
        found.where("place is not null")
        .select("lang", "number", "place", "value")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "number").orderBy(F.desc("value"), "place")))
        .where(F.col("rank") <= top)
    )
    items = best.join(terms.select("place", F.col("term").alias("item")), "place").join(sources, ["lang", "number"])
    return pairs.union(items.select("lang", "source", F.lit("term"), "item", "value", "rank"))


def audit_sources_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How each language's sources differ from each other, and the terms that set them apart."""
    return audit(read_table(spark, sf_dir, "documents"))
