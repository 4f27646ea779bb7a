"""Positions and running totals over a whole table in a given order.

A plain window over the table would put all rows, or all rows of a large group,
into one task. Here rows are range-partitioned, each partition is summed on its
own, and only one number per partition and group is carried forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fhirloom.llm.corpus import stored

#: Bits below the partition number in monotonically_increasing_id().
_ROW_BITS = 33


def running_totals(
    rows: DataFrame, order: list[Column], size: str, group: str | None, job: str
) -> DataFrame:
    """``rows`` with ``row_key`` (unique) and ``before``: the sum of ``size`` over earlier rows.

    Rows are taken in ``order``, which must begin with ``group`` when one is
    given; totals then start anew for each group. Rows equal in every order
    column may swap places. ``size`` must not be null. The rows are written to
    the shared folder once, since a range partitioning is not the same twice.
    """
    placed = stored(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("row_key", F.monotonically_increasing_id()),
        job,
    ).withColumn("_part", F.shiftright("row_key", _ROW_BITS))
    keys = [group] if group else []
    parts = placed.groupBy("_part", *keys).agg(F.sum(size).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("_part").alias("_offset_part"),
        *[F.col(k).alias(f"_offset_{k}") for k in keys],
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy("_part", *keys).orderBy("row_key").rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("_part") == F.col("_offset_part")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_offset_{k}"))
    return (
        placed.withColumn("_inside", F.coalesce(F.sum(size).over(inside), F.lit(0)))
        .join(offsets, same)
        .withColumn("before", F.col("_offset") + F.col("_inside"))
        .select(*rows.columns, "row_key", "before")
    )
