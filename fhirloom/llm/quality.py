"""Reject low-quality documents by simple counts and by n-gram perplexity.

Spark counts the n-grams of bytes of all texts and fits a modified Kneser-Ney model
to them. The model grows with the corpus and stays in Spark: texts are dealt into
groups, and each group is sent the probabilities of just the n-grams that it has.
Text that the model finds far harder, or far easier, to predict than usual for
its language is rejected: noise is hard to predict, boilerplate and shouting easy.

Every text is also part of what the model learns from. So each byte is judged by the
counts of all others, its own occurrence taken out; noise would otherwise look
familiar because it has been seen once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fhirloom.llm.corpus import joined_bytes, read_table, stored, text_steps

#: Bytes in the longest n-grams; their codes must fit into 63 bits.
ORDER = 5
#: Counts of so many steps are held before they are added up.
_MERGED_STEPS = 8
#: Text of one group, in bytes. Larger groups ask for fewer n-grams in all, but are held in memory.
GROUP_BYTES = 32 << 20
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
#: Bands reach this many quartile distances beyond a language's quartiles.
BAND_WIDTH = 3.0
#: Least distance between quartiles, in bits for each byte; texts much alike would leave a band without width.
LEAST_SPREAD = 0.03


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the n-grams at all positions, which of them lie inside one text, and the texts' offsets."""
    data, offsets = joined_bytes(column)
    padded = np.concatenate([data, np.zeros(ORDER, np.uint8)]).astype(np.int64)
    codes = np.zeros(len(data), np.int64)
    inside = np.ones(len(data), bool)
    for k in range(ORDER):
        codes = codes << 8 | padded[k : k + len(data)]
    for k in range(1, ORDER):
        last = offsets[1:] - k
        inside[last[last >= 0]] = False
    return codes, inside, offsets


def _merged(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[first], np.add.reduceat(counts, first) if len(first) else counts


def _tally(steps: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes of the n-grams in all steps, and how often each comes."""
    codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in steps:
        found, inside, _ = _grams(step.column("text"))
        new, times = np.unique(found[inside], return_counts=True)
        codes.append(new)
        counts.append(times)
        if len(codes) > _MERGED_STEPS:
            merged = _merged(np.concatenate(codes), np.concatenate(counts))
            codes, counts = [merged[0]], [merged[1]]
    return _merged(np.concatenate(codes), np.concatenate(counts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, counts = _tally(text_steps(batches))
    yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])


def distinct_texts(documents: DataFrame) -> DataFrame:
    """``text_key`` and ``text`` of every different text that is not null.

    Only texts that have copies are gathered; all others stay where they are read.
    """
    texts = documents.where("text is not null").select(F.xxhash64("text").alias("text_key"), "text")
    copied = stored(texts.groupBy("text_key").count().where("count > 1").select("text_key"), "copied_texts")
    single = texts.join(copied, "text_key", "left_anti")
    return single.union(texts.join(copied, "text_key", "left_semi").dropDuplicates(["text_key"]))


def _discounts(levels: list[DataFrame]) -> list[list[float]]:
    """For each level, what is taken off counts of 0, 1, 2 and 3 or more."""
    few = [t.where("times <= 4").groupBy("times").count().withColumn("level", F.lit(i)) for i, t in enumerate(levels)]
    found = {(r["level"], r["times"]): r["count"] for r in reduce(DataFrame.union, few).collect()}
    result = []
    for i in range(len(levels)):
        of = [found.get((i, k), 1) for k in (1, 2, 3, 4)]
        share = of[0] / (of[0] + 2 * of[1])
        result.append([0.0] + [min(max(k - (k + 1) * share * of[k] / of[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)])
    return result


def fit(counts: DataFrame) -> list[DataFrame]:
    """A modified Kneser-Ney model from ``code`` and ``n`` of the longest n-grams: one table for each length, from 1 on.

    For every n-gram: ``p``, the probability of its last byte after the others;
    ``rest``, the weight that its context leaves for shorter n-grams; and ``p_others``,
    the probability if one occurrence of the n-gram had not been counted.
    """
    tables = [counts.select("code", F.col("n").alias("times"))]
    for n in range(ORDER - 1, 0, -1):
        # A shorter n-gram counts how many different bytes stand before it.
        shorter = F.col("code").bitwiseAND(F.lit((1 << 8 * n) - 1))
        tables.insert(0, tables[0].groupBy(shorter.alias("code")).agg(F.count("*").alias("times")))

    levels: list[DataFrame] = []
    for n, (table, cut) in enumerate(zip(tables, _discounts(tables)), 1):
        times, total, spare = F.col("times"), F.col("_total"), F.col("_spare")

        def off(count: Column) -> Column:
            return F.element_at(F.array(*map(F.lit, cut)), (F.least(count, F.lit(3)) + 1).cast("int"))

        context = Window.partitionBy(F.shiftright("code", 8))
        grades = [F.count_if(times == 1), F.count_if(times == 2), F.count_if(times >= 3)]
        table = table.select(
            "code",
            "times",
            F.sum("times").over(context).alias("_total"),
            sum(grade.over(context) * d for grade, d in zip(grades, cut[1:])).alias("_spare"),
        )
        if levels:
            below = levels[-1].select(F.col("code").alias("_end"), F.col("p").alias("_p"), F.col("p_others").alias("_p_others"))
            table = table.join(below, F.col("code").bitwiseAND(F.lit((1 << 8 * (n - 1)) - 1)) == F.col("_end"))
        else:
            table = table.withColumns({"_p": F.lit(1 / 256), "_p_others": F.lit(1 / 256)})
        # Without its only occurrence, an n-gram no longer counts for the shorter one at its end either.
        below_others = F.when(times == 1, F.col("_p_others")).otherwise(F.col("_p"))
        left = spare - off(times) + off(times - 1)
        others = (times - 1 - off(times - 1) + left * below_others) / F.nullif(total - 1, F.lit(0))
        levels.append(
            table.select(
                "code",
                ((times - off(times) + spare * F.col("_p")) / total).alias("p"),
                (spare / total).alias("rest"),
                F.coalesce(others, below_others).alias("p_others"),
            )
        )
    return levels


def model_of(documents: DataFrame) -> DataFrame:
    """``code`` and ``log_p`` of every n-gram in ``documents``, judged by all its other occurrences in distinct texts.

    Were copies counted, the model would know a text that has many of them too well.
    """
    texts = distinct_texts(documents).select("text")
    counts = texts.mapInArrow(_count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    longest = fit(stored(counts, "ngrams"))[-1]
    return stored(longest.select("code", F.log2("p_others").cast("float").alias("log_p")), "ngram_model")


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words inside repeated windows of three."""
    raw = text.encode()
    words = raw.split()
    if not words:
        return 0, 0, sum(map(text.count, SYMBOLS)), 0, 0
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen: set = set()
        twice: set = set()
        for w in windows:
            (twice if w in seen else seen).add(w)
        covered = 0
        for i, w in enumerate(windows):
            if w in twice:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _asked(texts: pa.Table) -> pa.Table:
    """The different n-grams of one group's texts."""
    codes, _ = _tally(text_steps(texts.to_batches()))
    return pa.table({"group": pa.repeat(texts["group"][0], len(codes)), "code": codes})


def _score(texts: pa.Table, model: pa.Table) -> pa.Table:
    """Counts and mean bits for each byte of a group's texts, whose n-grams are all in ``model``."""
    codes, log_p = model["code"].to_numpy(), model["log_p"].to_numpy()
    order = np.argsort(codes)
    codes, log_p = codes[order], log_p[order].astype(np.float64)
    kept = ["doc_id", "lang", "text_key"]
    scored = []
    for step in text_steps(texts.to_batches()):
        wanted, inside, offsets = _grams(step.column("text"))
        logs = np.zeros(len(wanted) + 1)
        logs[:-1][inside] = log_p[np.searchsorted(codes, wanted[inside])]
        sums = np.diff(np.concatenate([[0.0], np.cumsum(logs)])[offsets])
        grams = np.maximum(np.diff(offsets) - (ORDER - 1), 0)
        mean = pa.array(-sums / np.maximum(grams, 1), mask=grams == 0)
        counts = np.array([text_counts(t or "") for t in step.column("text").to_pylist()], np.int64).T
        scored.append(
            pa.RecordBatch.from_arrays([*map(step.column, kept), *map(pa.array, counts), mean], [*kept, *_COUNTS, "log_perplexity"])
        )
    return pa.Table.from_batches(scored)


def measure(documents: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """For each row: ``doc_id``, ``lang``, ``text_key``, the counts, ``base_failed`` and ``log_perplexity``.

    A null text counts as empty. Texts shorter than one n-gram have no
    perplexity. Other columns are not read.
    """
    model = model_of(documents)
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    groups = size // group_bytes + 1
    group = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))
    # Both uses of the dealt rows read the same columns, so that Spark deals them only once.
    dealt = documents.select("doc_id", "lang", F.xxhash64("text").alias("text_key"), "text", group.alias("group"))
    dealt = dealt.repartition(2 * groups, "group")
    asked = dealt.groupBy("group").applyInArrow(_asked, "group long, code long").join(model, "code")
    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in _COUNTS)
    return (
        dealt.groupBy("group")
        .cogroup(asked.select("group", "code", "log_p").groupBy("group"))
        .applyInArrow(_score, f"doc_id {kind}, lang string, text_key long, {columns}, log_perplexity double")
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS)
            | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT),
        )
    )


def judge(documents: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """The rows of ``measure`` with ``kept``.

    Each language, null being one of its own, has a band of log perplexity
    around its quartiles, taken over its distinct texts that pass the counts,
    so that copies of a text do not narrow it.
    """
    measured = stored(measure(documents), "quality")
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000)
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_SPREAD))
    bands = (
        measured.where("not base_failed")
        .groupBy(F.col("lang").alias("_lang"), "text_key")
        .agg(F.min("log_perplexity").alias("log_perplexity"))
        .groupBy("_lang")
        .agg(quartiles.alias("q"))
        .select("_lang", (F.col("q")[0] - width * spread).alias("_low"), (F.col("q")[1] + width * spread).alias("_high"))
    )
    usual = F.col("log_perplexity").between(F.col("_low"), F.col("_high"))
    return (
        measured.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(True)))
        .drop("_lang", "_low", "_high")
    )


def good_documents(documents: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """The rows of ``documents`` that are kept, with their columns."""
    kept = judge(documents, width).where("kept").select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_key"))
    return documents.join(kept, same, "left_semi")


def judge_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *_COUNTS, "base_failed", "kept", F.pow(F.lit(2.0), "log_perplexity").alias("perplexity")
    )
