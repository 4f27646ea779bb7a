"""Mix sources to target weights with a low-discrepancy schedule.

The words of each source, its documents shuffled, are cut into blocks of equal
length. The mix is a sequence of slots; slot i belongs to the source whose
interval of cumulative weight holds the i-th golden-ratio point, which spreads
every source evenly over the whole sequence. The r-th slot of a source takes its
r-th block, starting over when the blocks run out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.llm.corpus import read_table, stored
from fhirloom.llm.ordering import running_totals

BLOCK_WORDS = 32
MAX_EPOCHS = 3
WEIGHT_CYCLE = (1, 2, 3)
WORD = r"[^\x20\x09-\x0D]+"
SEED = 7

#: Golden-ratio step in units of 2**-31: point i is i * _STEP mod 2**31.
_UNIT = 2**31
_STEP = 1_327_217_885
#: Cells of the unit interval by which points meet the sources' intervals.
_CELLS = 4096


def targets(sizes: list[int], weights: list[float], most: float = MAX_EPOCHS) -> list[float]:
    """Shares of the total by weight, none above ``most`` times its size.

    What a full source cannot take is shared again by weight among the others,
    until none is above its limit.
    """
    found = [0.0] * len(sizes)
    free = {i for i, s in enumerate(sizes) if s > 0}
    left = float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most * sizes[i]}
        for i in full or free:
            found[i] = float(most * sizes[i]) if full else weights[i] * unit
        left -= sum(found[i] for i in full)
        free = free - full if full else set()
    return found


def source_targets(sized: DataFrame) -> DataFrame:
    """One row per source: ``sid``, ``source``, ``source_size``, ``target``.

    Sources come by code point with null last, and weigh 1, 2, 3, 1, 2, 3, ...
    Only these per-source totals pass through the driver.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    goal = targets([r.size for r in rows], [WEIGHT_CYCLE[i % len(WEIGHT_CYCLE)] for i in range(len(rows))])
    return sized.sparkSession.createDataFrame(
        [(i, r.source, r.size, t) for i, (r, t) in enumerate(zip(rows, goal))],
        "sid int, source string, source_size long, target double",
    )


def schedule(spark: SparkSession, sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``slot``, ``sid``, ``block`` and ``epoch`` (0 for a block's first use)."""
    cells, low, total = [], 0.0, 0.0
    rows = [r for r in sources.orderBy("sid").collect() if r.target > 0]
    blocks = {r.sid: math.ceil(r.source_size / block_words) for r in rows}
    slots = {r.sid: r.target * blocks[r.sid] / r.source_size for r in rows}
    total = sum(slots.values())
    for r in rows:
        high = _UNIT if r is rows[-1] else min(_UNIT, low + slots[r.sid] / total * _UNIT)
        for cell in range(int(low * _CELLS // _UNIT), min(_CELLS - 1, int(high * _CELLS // _UNIT)) + 1):
            cells.append((cell, r.sid, low, float(high), blocks[r.sid]))
        low = high
    intervals = spark.createDataFrame(cells, "cell int, sid int, low double, high double, blocks long")
    point = F.expr(f"(id % {_UNIT}) * {_STEP}L % {_UNIT}")
    placed = (
        spark.range(round(total))
        .withColumn("point", point)
        .withColumn("cell", F.expr(f"cast(point div {_UNIT // _CELLS} as int)"))
        .join(F.broadcast(intervals), "cell")
        .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select(F.col("id").alias("slot"), "sid", "blocks", F.lit(1).cast("long").alias("one"))
    )
    ranked = running_totals(placed, [F.col("sid"), F.col("slot")], "one", "sid", "mixing-slots")
    return ranked.select(
        "slot", "sid", F.expr("before % blocks").alias("block"), F.expr("before div blocks").alias("epoch")
    ).where(F.col("epoch") < MAX_EPOCHS)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(documents: DataFrame, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix as (uses, members).

    ``uses`` has a row for each piece of a document that a slot takes:
    ``row_key``, ``slot``, ``epoch``, ``first_word`` (in the document, from 0)
    and ``words``. ``members`` has a row for each input row: ``row_key``,
    ``doc_id``, ``text_key`` (a hash of the text), ``size``, ``source_size`` and
    ``target``. A null text has no words and is never taken; rows that repeat a
    ``doc_id`` are mixed each on their own. Other columns are not read.
    """
    spark = documents.sparkSession
    sized = stored(
        documents.select(
            "doc_id", "source", F.xxhash64("text").alias("text_key"), word_count(F.col("text")).alias("size")
        ),
        "mixing-sizes",
    )
    sources = source_targets(sized)
    known = sources.withColumnRenamed("source", "_source")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    shuffled = [F.col("sid"), F.xxhash64("doc_id", F.lit(SEED)), F.col("doc_id"), F.col("text_key")]
    members = running_totals(rows, shuffled, "size", "sid", "mixing-documents")
    block = F.explode(F.expr(f"sequence(before div {block_words}, (before + size - 1) div {block_words})"))
    start = F.greatest("before", F.col("block") * block_words)
    end = F.least(F.col("before") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = (
        members.where("size > 0")
        .select("row_key", "sid", "before", "size", block.alias("block"))
        .select("row_key", "sid", "block", (start - F.col("before")).alias("first_word"), (end - start).alias("words"))
    )
    uses = pieces.join(schedule(spark, sources, block_words), ["sid", "block"])
    return uses.drop("sid", "block"), members.drop("sid", "before")


def mixed_sizes(documents: DataFrame) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    uses, members = mix(documents)
    taken = uses.groupBy("row_key").agg(F.sum("words").alias("taken"))
    return members.join(taken, "row_key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, one row for each time one is taken, with the input's columns and ``slot``.

    ``slot`` is where in the mix the document begins. Read in that order, every
    stretch of the mix has its sources near their target weights. Short documents
    may begin in the same slot. An input column named ``slot`` is replaced.

    A document at the end of a source's last round may be taken in part; it then
    keeps that many words from its start, with the white space between them.
    ``n_chars``, where there is one, is counted anew. Rows that repeat both
    ``doc_id`` and text keep all their takes but share one row's other columns.
    """
    uses, members = mix(documents)
    takes = uses.groupBy("row_key", "epoch").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    per_text = (
        members.join(takes, "row_key")
        .groupBy(F.col("doc_id").alias("_doc_id"), "text_key")
        .agg(F.max("size").alias("_size"), F.collect_list(F.struct("words", "slot")).alias("_takes"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("text_key"))
    taken = (
        documents.join(per_text, same)
        .dropDuplicates(["_doc_id", "text_key"])
        .withColumn("_take", F.explode("_takes"))
    )
    gap, word = r"[\x20\x09-\x0D]", WORD
    start = F.regexp_substr("text", F.concat(F.lit(f"^(?:{gap}*+{word}+){{"), F.col("_take.words"), F.lit("}+")))
    text = F.when(F.col("_take.words") == F.col("_size"), F.col("text")).otherwise(start)
    columns = {"text": text}
    if "n_chars" in documents.columns:
        columns["n_chars"] = F.length(text).cast(documents.schema["n_chars"].dataType)
    kept = [columns.get(c, F.col(c)).alias(c) for c in documents.columns if c != "slot"]
    return taken.select(*kept, F.col("_take.slot").alias("slot"))


def mix_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources at their target weights takes from every document."""
    return mixed_sizes(read_table(spark, sf_dir, "documents"))
