"""Arrays attached to parent rows, pooled across rows that share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirloom.session import run_dir


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """``_key`` of every non-NULL key that several rows hold.

    They are counted alone and written, so that Spark knows how few they are
    before it plans what to do with the rows.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).count()
    repeated = counts.where(F.col("count") > 1).select("_key")
    path = run_dir(df.sparkSession, "repeated_keys")
    repeated.write.parquet(path)
    return df.sparkSession.read.schema(repeated.schema).parquet(path)


def pool_arrays_by_key(df: DataFrame, key: str, arr: str, unique: bool = False) -> DataFrame:
    """Give each row the concatenated ``arr`` elements of every row with its key.

    A row whose key is unique keeps its own array, and is not shuffled unless
    repeated keys are too many to broadcast; only rows with a repeated key are
    grouped. A NULL key matches nothing, so such a row gets an empty array.
    Element order is left to the caller. Where keys are known to be ``unique``
    there is nothing to pool.
    """
    own = F.when(F.col(key).isNull(), F.filter(F.col(arr), lambda e: F.lit(False))).otherwise(F.col(arr))
    if unique:
        return df.withColumn(arr, own)
    repeated = repeated_keys(df, key)
    same = df[key] == repeated["_key"]
    alone = df.join(repeated, same, "left_anti").withColumn(arr, own)
    shared = df.join(repeated, same)
    pooled = shared.groupBy("_key").agg(F.flatten(F.collect_list(arr)).alias("_pooled"))
    return alone.unionByName(shared.join(pooled, "_key").withColumn(arr, F.col("_pooled")).select(*df.columns))
