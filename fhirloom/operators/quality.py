"""Declared data checks. Each check returns the rows that violate it.

A check passes when it returns no rows. Suites count those rows for many
checks at once: in-row checks of one table share a single aggregation pass,
key checks a single grouped count, and foreign keys an anti join each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fhirloom.functions.curie import fails_uri_or_curie


def _tag(table: str, column: str) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column")]


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL; empty strings are values."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """``(table_name, column, null_rows)`` for each column, in one pass."""
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("null_rows"))
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.lit(table).alias("table_name"), F.inline(rows))


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` held by more than one row, with its count."""
    grouped = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return grouped.where(F.col("count") > 1).select(
        *_tag(table, column), F.col(column).cast("string").alias("value"), F.col("count").alias("n")
    )


def repeated_tuples(df: DataFrame, columns: list[str]) -> DataFrame:
    """Each tuple of ``columns`` held by more than one row; NULLs group together."""
    return df.groupBy(*columns).count().where(F.col("count") > 1)


def repeated_pairs(df: DataFrame, table: str, owner: str, value: str) -> DataFrame:
    return repeated_tuples(df, [owner, value]).select(
        F.lit(table).alias("table_name"),
        F.col(owner).cast("string").alias("owner_id"),
        F.col(value).cast("string").alias("value"),
        F.col("count").alias("n"),
    )


def values_outside(df: DataFrame, table: str, column: str, accepted: tuple[str, ...]) -> DataFrame:
    """Each non-NULL value outside ``accepted`` (exact match), with its count."""
    outside = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
    return outside.groupBy(column).count().select(
        *_tag(table, column), F.col(column).alias("value"), F.col("count").alias("n")
    )


def format_failures(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows whose non-NULL value is neither a CURIE nor a URI."""
    return df.where(fails_uri_or_curie(F.col(column))).select(
        *_tag(table, column), F.col(column).alias("value_to_check")
    )


def over_length(df: DataFrame, table: str, column: str, limit: int) -> DataFrame:
    """Rows whose value has more than ``limit`` characters."""
    length = F.char_length(F.col(column))
    return df.where(length > limit).select(
        *_tag(table, column), F.col(column).alias("value"), length.cast("int").alias("length")
    )


def parent_keys(parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL keys of a parent table."""
    return parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull())


def dangling_values(child: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``(value, n)``: each non-NULL key of ``child`` that names no parent key, with its row count.

    Child keys are counted per distinct value first, map-side, so a key
    held by a third of the rows becomes one partial count per task before
    anything is shuffled; only distinct values meet the parent ``keys``
    (a ``_pk`` column, see ``parent_keys``). NULL keys are dropped: an anti
    join would keep them, but an optional reference is valid.
    """
    values = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return values.join(keys, values["value"] == keys["_pk"], "left_anti")


def rows_holding(child: DataFrame, table: str, column: str, child_id: str, values: DataFrame) -> DataFrame:
    """Child rows whose ``column`` is one of ``values`` (a ``_dangling`` column), repeats kept."""
    rows = child.join(values, child[column] == values["_dangling"], "left_semi")
    return rows.select(
        *_tag(table, column),
        F.col(child_id).cast("string").alias("child_id"),
        F.col(column).cast("string").alias("value"),
    )


def verbatim_copies(df: DataFrame, table: str) -> DataFrame:
    """Groups of rows equal in every column (NULLs equal), with their size.

    Rows are grouped by their first value and a SHA-256 digest of their JSON
    form (NULLs kept, so NULL and '' differ), so whole rows with their long
    texts are not shuffled.
    """
    first = df.columns[0]
    digest = F.sha2(
        F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}), 256
    )
    return (
        df.groupBy(F.col(first).cast("string").alias("first_value"), digest.alias("_row"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(table).alias("table_name"), "first_value", "n")
    )


@dataclass(frozen=True)
class ModelCheck:
    """One declared check on a model's column (or columns)."""

    columns: tuple[str, ...]
    check: str
    values: tuple[str, ...] = ()

    @property
    def column(self) -> str:
        return ",".join(self.columns)

    @property
    def in_row(self) -> bool:
        """Whether a row fails by itself, without being compared with others."""
        return self.check in ("not_null", "accepted_values")

    def fails(self) -> Column:
        """Whether a row fails an in-row check."""
        value = F.col(self.columns[0])
        return value.isNull() if self.check == "not_null" else value.isNotNull() & ~value.isin(*self.values)


@dataclass(frozen=True)
class Model:
    """Some rows of a table, and the checks declared for them."""

    name: str
    rows: Column
    checks: list[ModelCheck]


REPORT_SCHEMA = "model string, column string, check string, failures long"


def _report(parts: list[DataFrame]) -> DataFrame:
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.select("model", "column", "check", "failures", (F.col("failures") == 0).alias("passed"))


def _labels(model: Model, chk: ModelCheck) -> list[Column]:
    return [F.lit(model.name).alias("model"), F.lit(chk.column).alias("column"), F.lit(chk.check).alias("check")]


def _key_failures(df: DataFrame, models: list[Model]) -> DataFrame:
    """Failures of all uniqueness checks on one table, with a single grouped count.

    Each row is unpivoted into one ``(check, key)`` row per uniqueness
    check of its models, where ``key`` is the array of the checked values (an
    all-NULL single key is skipped, as NULLs are never repeated values). One
    pre-aggregated count by ``(check, key)`` then serves every check.
    """
    keyed = [(m, chk) for m in models for chk in m.checks if not chk.in_row]
    if not keyed:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    entries = []
    for i, (model, chk) in enumerate(keyed):
        key = F.array(*[F.col(c).cast("string") for c in chk.columns])
        keep = model.rows & F.col(chk.columns[0]).isNotNull() if chk.check == "unique" else model.rows
        entries.append(F.when(keep, F.struct(F.lit(i).alias("k"), key.alias("v"))))
    pairs = df.select(F.explode(F.array_compact(F.array(*entries))).alias("e"))
    repeated = (
        pairs.groupBy(F.col("e.k").alias("k"), F.col("e.v").alias("v"))
        .count()
        .where(F.col("count") > 1)
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    declared = F.array(*[F.struct(F.lit(i).alias("k"), *_labels(m, chk)) for i, (m, chk) in enumerate(keyed)])
    # One row for each check, so the broadcast is bounded by what is declared.
    return df.sparkSession.range(1).select(F.inline(declared)).join(F.broadcast(repeated), "k", "left").select(
        "model", "column", "check", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("failures")
    )


def _in_row_failures(df: DataFrame, model: Model) -> DataFrame:
    """Failures of a model's in-row checks in one pass: rows without a value, or distinct values outside a vocabulary."""
    checks = [chk for chk in model.checks if chk.in_row]
    if not checks:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    counts = [
        F.count_if(chk.fails()) if chk.check == "not_null" else F.count_distinct(F.when(chk.fails(), F.col(chk.column)))
        for chk in checks
    ]
    rows = F.array(
        *[F.struct(*_labels(model, chk), F.col(f"_c{i}").cast("bigint").alias("failures")) for i, chk in enumerate(checks)]
    )
    return df.where(model.rows).agg(*[n.alias(f"_c{i}") for i, n in enumerate(counts)]).select(F.inline(rows))


def model_check_report(models: list[tuple[str, DataFrame, list[ModelCheck]]]) -> DataFrame:
    """``(model, column, check, failures, passed)`` for every declared check.

    Per model, the in-row checks share one aggregation and the uniqueness
    checks one grouped count, so each model is scanned twice however many
    checks it declares.
    """
    parts = []
    for name, df, checks in models:
        model = Model(name, F.lit(True), checks)
        parts += [_in_row_failures(df, model), _key_failures(df, [model])]
    return _report(parts)


def observed(df: DataFrame, models: list[Model]) -> tuple[DataFrame, Observation]:
    """``df``, which counts the rows that fail each in-row check while it is being written.

    Write it without a further shuffle, so that a repeated task counts once.
    """
    seen = Observation()
    counts = [
        F.count_if(model.rows & chk.fails()).alias(f"{model.name}:{chk.column}:{chk.check}")
        for model in models
        for chk in model.checks
        if chk.in_row
    ]
    return df.observe(seen, *counts), seen


def written_check_report(stored: DataFrame, models: list[Model], seen: dict[str, int]) -> DataFrame:
    """``(model, column, check, failures, passed)`` for a table that ``observed`` counted while it was written.

    Only the columns of uniqueness checks are read again, once, and those whose
    values turned out to break a vocabulary.
    """
    known, parts = [], [_key_failures(stored, models)]
    for model in models:
        for chk in model.checks:
            rows = seen.get(f"{model.name}:{chk.column}:{chk.check}", 0)
            if chk.check == "accepted_values" and rows:
                parts.append(_in_row_failures(stored, Model(model.name, model.rows, [chk])))
            elif chk.in_row:
                known.append((model.name, chk.column, chk.check, rows))
    return _report([stored.sparkSession.createDataFrame(known, REPORT_SCHEMA), *parts])
