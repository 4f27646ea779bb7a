"""Draw the documents whose wording is most like a target text's.

Words and pairs of neighbouring words fall into buckets by their CRC-32. A bucket
that is fuller in the target than in the corpus speaks for the documents that use
it. Documents are drawn without replacement, in proportion to that weight: each gets
a random number from its id, and those with the highest sums win.

Most words and pairs of a text are among a few thousand frequent ones. These are
looked up, in a table whose size is fixed; the rest are hashed where they stand. Both
give the same buckets, so what is frequent has no influence on the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.llm.corpus import read_table, stored, text_steps
from fhirloom.llm.ordering import running_totals

BUCKETS = 10_000
SHARE_PERCENT = 25
LEAST_WORDS = 20
SEED = 7
#: Frequent words and pairs that are looked up.
HEAD_WORDS, HEAD_PAIRS = 1 << 15, 1 << 17
#: Every byte of a word as itself, A-Z in lower case; all others as a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _thinned(counts: Counter, most: int) -> Counter:
    """At most ``most`` counts, all lessened alike; whatever is more frequent than one in ``most`` always stays."""
    if len(counts) <= most:
        return counts
    least = int(np.partition(np.fromiter(counts.values(), np.int64), -most - 1)[-most - 1])
    return Counter({key: n - least for key, n in counts.items() if n > least})


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The frequent words (without ``next``) and pairs of one part of the corpus, in bounded memory."""
    words, pairs = Counter(), Counter()
    for step in text_steps(batches):
        for text in step.column("text").to_pylist():
            found = words_of(text)
            words.update(found)
            pairs.update(zip(found, found[1:]))
        if len(words) > 4 * HEAD_WORDS:
            words = _thinned(words, HEAD_WORDS)
        if len(pairs) > 4 * HEAD_PAIRS:
            pairs = _thinned(pairs, HEAD_PAIRS)
    words, pairs = _thinned(words, HEAD_WORDS), _thinned(pairs, HEAD_PAIRS)
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([*words, *(p[0] for p in pairs)], pa.binary()),
            pa.array([*repeat(None, len(words)), *(p[1] for p in pairs)], pa.binary()),
            pa.array([*words.values(), *pairs.values()], pa.int64()),
        ],
        ["word", "next", "n"],
    )


@dataclass(frozen=True)
class Head:
    """Frequent words with their places, CRC states and buckets, and frequent pairs, sorted, with their buckets."""

    places: dict[bytes, int]
    states: np.ndarray
    pairs: np.ndarray
    pair_buckets: np.ndarray


def _most_frequent(counts: DataFrame, most: int) -> pa.Table:
    """As many of the most frequent rows as ``most`` allows, grades of like frequency being taken whole.

    The few sizes of the grades are gathered first, so that no task sends rows that are not taken.
    """
    grade = F.floor(8 * F.log2("n"))
    least, total = None, 0
    for size in sorted(counts.groupBy(grade.alias("grade")).count().collect(), reverse=True):
        total += size["count"]
        if total > most:
            break
        least = size.grade
    return counts.where(grade >= least if least is not None else F.lit(False)).toArrow()


def frequent_features(documents: DataFrame) -> Head:
    """The most frequent words and pairs of all documents; the parameters bound how many there are."""
    counts = stored(
        documents.select("text").mapInArrow(_frequent, "word binary, next binary, n long").groupBy("word", "next").agg(F.sum("n").alias("n")),
        "frequent",
    )
    words = sorted(_most_frequent(counts.where("next is null"), HEAD_WORDS)["word"].to_pylist())
    places = {word: i for i, word in enumerate(words)}
    pairs = _most_frequent(counts.where("next is not null"), HEAD_PAIRS)
    found = {}
    for first, second in zip(pairs["word"].to_pylist(), pairs["next"].to_pylist()):
        if first in places and second in places:
            found[places[first] * len(words) + places[second]] = crc32(first + b" " + second) % BUCKETS
    codes = sorted(found)
    return Head(
        places,
        np.array([crc32(w) for w in words], np.int64),
        np.array(codes, np.int64),
        np.array([found[c] for c in codes], np.int64),
    )


def _buckets(texts: list[str | None], head: Head) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features, text by text; how many features each text has; and how many words."""
    split = [words_of(t) for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    words = [w for part in split for w in part]
    if not words:
        return np.zeros(0, np.int64), sizes, sizes
    places = np.fromiter(map(head.places.get, words, repeat(-1)), np.int64, len(words))
    states = head.states[places] if len(head.states) else np.zeros(len(words), np.int64)
    tail = np.flatnonzero(places < 0)
    states[tail] = [crc32(words[i]) for i in tail.tolist()]

    last = np.zeros(len(words), bool)
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    first = np.flatnonzero(~last)
    pairs = np.full(len(first), -1)
    if len(head.pairs):
        codes = places[first] * len(head.states) + places[first + 1]
        at = np.minimum(np.searchsorted(head.pairs, codes), len(head.pairs) - 1)
        known = (head.pairs[at] == codes) & (places[first] >= 0) & (places[first + 1] >= 0)
        pairs[known] = head.pair_buckets[at[known]]
    rest = np.flatnonzero(pairs < 0)
    # The CRC of a pair goes on from the state after its first word.
    pairs[rest] = [crc32(words[i + 1], crc32(b" ", s)) % BUCKETS for i, s in zip(first[rest].tolist(), states[first[rest]].tolist())]

    buckets = np.empty((len(words), 2), np.int64)
    buckets[:, 0] = states % BUCKETS
    buckets[first, 1] = pairs
    filled = np.ones((len(words), 2), bool)
    filled[last, 1] = False
    return buckets[filled], np.maximum(2 * sizes - 1, 0), sizes


def bucket_totals(texts: DataFrame, head: Head) -> np.ndarray:
    """Features of all ``text`` values in each bucket."""
    known = texts.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for step in text_steps(batches):
            total += np.bincount(_buckets(step.column("text").to_pylist(), known.value)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS), pa.int32()), pa.array(total)], ["bucket", "n"])

    result = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        result[row.bucket] = row.n
    return result


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share, every bucket holding one more than was counted."""
    t_all, s_all = float(target.sum() + BUCKETS), float(corpus.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all))) for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def weigh(documents: DataFrame, target: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, ``text_key``, ``n_words``, ``n_features`` and ``weight``, the mean gain of its features."""
    context = documents.sparkSession.sparkContext
    head = frequent_features(documents)
    gains = context.broadcast(bucket_gains(bucket_totals(target, head), bucket_totals(documents, head)))
    known = context.broadcast(head)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches):
            buckets, features, words = _buckets(step.column("text").to_pylist(), known.value)
            sums = np.concatenate([[0], np.cumsum(gains.value[buckets])])[np.concatenate([[0], np.cumsum(features)])]
            weight = np.diff(sums) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays(
                [step.column("doc_id"), step.column("text_key"), pa.array(words), pa.array(features), pa.array(weight)],
                ["doc_id", "text_key", "n_words", "n_features", "weight"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        score, f"doc_id {kind}, text_key long, n_words long, n_features long, weight long"
    )


def resample(documents: DataFrame, target: DataFrame, percent: int = SHARE_PERCENT, seed: int = SEED) -> DataFrame:
    """The rows of ``weigh`` with ``score`` and ``rank``, which is null for rows that are not drawn.

    Of the rows with at least 20 words, ``percent`` in a hundred are drawn; equal
    scores go by ``doc_id``. A null text is empty, and a null ``doc_id`` counts as an
    empty one. Repeated rows are drawn one by one, each with a rank of its own.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    luck = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2**32)))
    weighed = stored(weigh(documents, target).withColumn("score", F.col("weight") + luck), "weights")
    able = F.col("n_words") >= LEAST_WORDS
    places = weighed.where(able).count() * percent // 100
    ranked = running_totals(weighed.where(able).withColumn("_one", F.lit(1)), [F.desc("score"), F.asc("doc_id")], "_one", None, "ranks")
    rank = F.when(F.col("before") < places, F.col("before") + 1)
    return ranked.select(*weighed.columns, rank.alias("rank")).union(
        weighed.where(~able).select("*", F.lit(None).cast("long").alias("rank"))
    )


def resampled_documents(documents: DataFrame, target: DataFrame, percent: int = SHARE_PERCENT, seed: int = SEED) -> DataFrame:
    """The rows of ``documents`` that are drawn, with their columns; a repeated row comes whenever one like it is drawn."""
    drawn = resample(documents, target, percent, seed).where("rank is not null")
    drawn = drawn.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_key"))
    return documents.join(drawn, same, "left_semi")


def resample_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark's wording, and its rank if it is drawn."""
    drawn = resample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
