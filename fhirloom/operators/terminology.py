"""Local codes to standard codings.

The code map (``harmony``) is global: its table and variable scoping columns
are ignored, so a local code means the same wherever it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fhirloom.functions.arrays import empty_array, sort_structs_nulls_last

CODING = T.StructType(
    [
        T.StructField("system", T.StringType(), True),
        T.StructField("code", T.StringType(), True),
        T.StructField("display", T.StringType(), True),
    ]
)


def coding(system, code, display):
    return F.struct(system.alias("system"), code.alias("code"), display.alias("display"))


def concept_mappings(harmony: DataFrame) -> DataFrame:
    """One ``(local_code, system, code, display)`` row per code-map row."""
    return harmony.select(
        "local_code",
        F.col("code_system").alias("system"),
        "code",
        "display",
    )


def codings_by_local_code(harmony: DataFrame) -> DataFrame:
    """All codings of each local code, repeats kept, sorted NULLs last."""
    grouped = concept_mappings(harmony).groupBy("local_code").agg(
        F.collect_list(coding(F.col("system"), F.col("code"), F.col("display"))).alias("codings")
    )
    return grouped.select(
        "local_code",
        sort_structs_nulls_last(F.col("codings"), ["system", "code", "display"]).alias("codings"),
    )


def attach_codings(
    df: DataFrame,
    codings: DataFrame,
    columns: list[str],
    out: str,
) -> DataFrame:
    """Add ``out``: the codings of each of ``columns``, concatenated in order.

    Matching is exact; NULL or unmapped values add nothing, so ``out`` is
    never NULL. ``codings`` has one row per local code, so the left joins
    never multiply rows.
    """
    cur = df
    parts = []
    for i, c in enumerate(columns):
        side = codings.select(F.col("local_code").alias(f"_lc{i}"), F.col("codings").alias(f"_cd{i}"))
        cur = cur.join(side, cur[c] == side[f"_lc{i}"], "left").drop(f"_lc{i}")
        parts.append(F.coalesce(F.col(f"_cd{i}"), empty_array(CODING)))
    return cur.withColumn(out, F.concat(*parts)).drop(*[f"_cd{i}" for i in range(len(columns))])
