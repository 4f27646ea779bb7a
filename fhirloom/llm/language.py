"""Language identification by cross-parsing against labelled text.

Labelled text of each language becomes a suffix automaton, which knows every
string that occurs in it. A text is then cut into the longest phrases that a
language's sample holds; the language that needs the fewest, weighed by the bits
that name a place in its sample and the symbol after the phrase, is the one in which
the text is cheapest to describe.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.llm.corpus import joined_bytes, read_table, text_steps

#: Bounds of the sample from which languages are learned: bytes for one language, bytes for all of them together
#: (each takes about 500 bytes of memory), texts drawn of a language, and languages, the most frequent first.
SAMPLE_BYTES = 32_000
TOTAL_BYTES = 128_000
SAMPLE_ROWS = (16, 200)
LANGUAGES = 1000
#: Pieces drawn from texts are about as long as this, unless there are few texts.
_PIECE = 160
UNKNOWN = "und"

_SYMBOLS = 64
_BLANK, _END = 0, 31
#: A text is parsed in stretches of this many bytes, side by side.
_STRETCH = 512


def _alphabet() -> np.ndarray:
    """Letters without case, bytes of UTF-8 sequences by their low bits, and one symbol for all else."""
    table = np.full(256, _BLANK, np.int32)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    table[128:] = 32 + np.arange(128) % 32
    return table


_ALPHABET = _alphabet()


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts exactly the substrings of ``symbols``; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            old = moves[at][symbol]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(moves)
                moves.append(dict(moves[old]))
                length.append(length[at] + 1)
                link.append(link[old])
                link[old] = link[new] = copy
                while at >= 0 and moves[at].get(symbol) == old:
                    moves[at][symbol] = copy
                    at = link[at]
        last = new
    return moves


class PhraseCounter:
    """Counts the phrases that texts need in each of several languages.

    All automata share one table. An entry holds twice the row of the next state,
    plus one if the phrase ended and the symbol begins a new one.
    """

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        tables, self.starts, self.weights = [], [], []
        at = 0
        for language in self.languages:
            symbols = _ALPHABET[np.frombuffer(samples[language], np.uint8)]
            moves = suffix_automaton(symbols.tolist())
            restart = np.full(_SYMBOLS, at * _SYMBOLS * 2 + 1, np.int64)
            for symbol, state in moves[0].items():
                restart[symbol] = (at + state) * _SYMBOLS * 2 + 1
            table = np.tile(restart, (len(moves), 1))
            for state, known in enumerate(moves):
                for symbol, following in known.items():
                    table[state, symbol] = (at + following) * _SYMBOLS * 2
            table[0, :] |= 1  # the first symbol of a text begins a phrase
            table[:, _END] = at * _SYMBOLS * 2
            tables.append(table)
            self.starts.append(at * _SYMBOLS)
            self.weights.append(np.log2(len(symbols) * _SYMBOLS))
            at += len(moves)
        self.table = np.concatenate(tables).ravel().astype(np.int32)

    def costs(self, column: pa.Array) -> np.ndarray:
        """Weighed phrases of each text (rows) in each language (columns)."""
        data, offsets = joined_bytes(column)
        sizes = np.diff(offsets)
        stretches = -(-sizes // _STRETCH)
        owner = np.repeat(np.arange(len(sizes)), stretches)
        first = np.cumsum(stretches) - stretches
        begin = offsets[owner] + (np.arange(len(owner)) - first[owner]) * _STRETCH
        symbols = np.full((len(owner), _STRETCH), _END, np.int32)
        filled = np.arange(_STRETCH)[None, :] < (offsets[owner + 1] - begin)[:, None]
        symbols[filled] = _ALPHABET[data]
        state = np.repeat(np.array(self.starts, np.int32)[:, None], len(owner), axis=1)
        phrases = np.zeros_like(state)
        for step in np.ascontiguousarray(symbols.T):
            found = self.table.take(state + step)
            phrases += found & 1
            state = found >> 1
        totals = np.zeros((len(sizes), len(self.languages)))
        np.add.at(totals, owner, phrases.T * np.array(self.weights))
        return totals


def learn(labelled: DataFrame, total: int = TOTAL_BYTES) -> PhraseCounter | None:
    """Automata from rows with ``doc_id``, ``text`` and a non-null ``lang``; None if no text is usable.

    The sample is bounded. The ``LANGUAGES`` most frequent labels (ties by name) share
    ``total`` bytes equally, none getting more than ``SAMPLE_BYTES``. A language's share
    is filled with short pieces of many texts, picked by a hash of ``doc_id`` and ``text``;
    a null or repeated ``doc_id`` does no harm.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    sizes = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    if not sizes:
        return None
    most = min(SAMPLE_BYTES, total // len(sizes))
    rows = min(max(most // _PIECE, SAMPLE_ROWS[0]), SAMPLE_ROWS[1])
    shares = usable.sparkSession.createDataFrame(
        [(r.lang, int(min(1.0, rows / r["count"]) * 1_000_000) + 1, -(-most // min(rows, r["count"]))) for r in sizes],
        "lang string, share long, piece int",
    )
    begin = F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.greatest(F.length("text") - F.col("piece"), F.lit(0)) + 1)
    sample = (
        usable.join(F.broadcast(shares), "lang")
        .withColumn("drawn", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)))
        .where("drawn < share")
        .select("lang", "drawn", F.substring("text", begin.cast("int") + 1, F.col("piece")).alias("text"))
        .distinct()
    )
    texts: dict[str, list[str]] = {}
    for r in sorted(sample.collect()):
        texts.setdefault(r.lang, []).append(r.text)
    return PhraseCounter({k: "\n".join(v).encode()[:most] for k, v in texts.items()})


def identify(documents: DataFrame, counter: PhraseCounter | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its text alone.

    ``score`` is how much cheaper the best language is than the second, from 0
    (a tie, which goes to the first by name) to 1. Without any letter, or with
    nothing learned, the language is ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(counter)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for step in text_steps(batches, limit=2 << 20):
            names = np.full(len(step), UNKNOWN, object)
            scores = np.zeros(len(step))
            if known:
                letters = step.column("letters").to_numpy(zero_copy_only=False).astype(bool)
                costs = known.costs(step.column("text"))
                names[letters] = np.array(known.languages, object)[costs.argmin(axis=1)][letters]
                best = np.sort(np.column_stack([costs, np.full(len(costs), np.inf)]), axis=1)
                scores[letters] = (1 - best[:, 0] / np.maximum(best[:, 1], 1e-9))[letters]
            yield pa.RecordBatch.from_arrays(
                [step.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
            )

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return documents.select("doc_id", "text", letters).mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """The quarter of all documents that is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def identify_languages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out quarter."""
    documents = read_table(spark, sf_dir, "documents")
    counter = learn(documents.where(~held_out()))
    return identify(documents, counter).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
