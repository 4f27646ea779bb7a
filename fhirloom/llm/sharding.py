"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered 0 to n - 1 in a fixed order. A Feistel network permutes the
smallest power of two that holds n, and numbers that land outside 0 to n - 1 are
permuted again until they are inside (cycle walking), which leaves a permutation
of exactly the n rows. The permuted number p gives shard ``p % shards`` and slot
``p // shards``, so anyone who knows a row's number, n and the key can compute
where the row is. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.llm.corpus import read_table
from fhirloom.llm.ordering import running_totals

SHARDS = 8
KEY = 20_240_229
_ROUNDS = 4
#: Each walk leaves 0..n-1 with a chance under a half, so this many never run out in practice.
_WALKS = 128


def _feistel(number: Column, bits: int, key: int) -> Column:
    """One permutation of 0 .. 2**bits - 1: each round swaps the halves and masks one by a hash of the other."""
    high, low = bits - bits // 2, bits // 2
    rounds = []
    for i in range(_ROUNDS):
        rounds.append(
            F.struct(
                F.lit(key + i).cast("long").alias("key"),
                F.lit(2**low).cast("long").alias("low"),
                F.lit(2**high).cast("long").alias("high"),
            )
        )
        high, low = low, high

    def one(x: Column, r: Column) -> Column:
        right = x % r["low"]
        mask = F.pmod(F.xxhash64(right, r["key"]), r["high"])
        left = F.call_function("div", x - right, r["low"])
        return right * r["high"] + left.bitwiseXOR(mask)

    return F.aggregate(F.array(*rounds), number.cast("long"), one)


def permuted(number: Column, n: int, key: int = KEY) -> Column:
    """The place of row ``number`` in the shuffle of ``n`` rows: a permutation of 0 .. n - 1."""
    bits = max(2, (n - 1).bit_length())
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(_WALKS)),
        _feistel(number, bits, key),
        lambda x, _: F.when(x < n, x).otherwise(_feistel(x, bits, key)),
    )
    placed = F.transform(F.array(walked), lambda x: F.when(x < n, x).otherwise(
        F.raise_error(F.lit("cycle walking did not end")).cast("long")))
    return placed[0]


def shard_rows(rows: DataFrame, order: list[Column], shards: int = SHARDS, key: int = KEY) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``order`` fixes the row numbers; rows equal in all of it may swap places.
    Shards differ by one row at most. An input column named ``shard`` or
    ``slot`` is replaced; an empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot", "row_key", "before", "_one")]
    numbered = running_totals(rows.select(*kept, F.lit(1).cast("long").alias("_one")), order, "_one", None, "sharding")
    n = numbered.count()
    place = numbered.withColumn("_place", permuted(F.col("before"), n, key) if n else F.lit(0).cast("long"))
    return place.select(
        *kept,
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.expr(f"_place div {shards}").alias("slot"),
    )


def shard_documents_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard, slot, size and text checksum of every document.

    Sizes count a text's UTF-8 bytes plus one; a null text has size 1 and
    checksum 0. Only these narrow columns are shuffled, never the texts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return shard_rows(rows, [F.col("doc_id"), F.col("text_crc32"), F.col("size")]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
