"""The class-scoped CURIE registry: resolution of every external id, and its checks.

Registry entries are keyed by ``(class, normalized prefix)``; an entry may
narrow itself to a program and to a value pattern. An entry with neither is
the group's catch-all. The registry is a small lookup, which
Spark broadcasts to the external ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fhirloom.catalog import PROGRAMS
from fhirloom.functions.curie import curie_prefix, curie_rest, registry_key
from fhirloom.operators.identifiers import link_rows
from fhirloom.sources.tables import read_source


def registry_entries(registry: DataFrame) -> DataFrame:
    return registry.select(
        F.col("class").alias("_class"),
        registry_key(F.col("curie_prefix")).alias("_key"),
        "position",
        "program",
        strict_end(F.col("value_pattern")).alias("value_pattern"),
        "fhir_system",
    )


def resolve_all_external_ids(links: DataFrame, registry: DataFrame) -> DataFrame:
    """Every link row paired with each entry of its class and prefix; none gives NULLs."""
    keyed = links.withColumn("prefix", curie_prefix(F.col("external_id")))
    entries = registry_entries(registry).select("_class", "_key", "fhir_system", "position")
    cond = (keyed["class"] == entries["_class"]) & (keyed["prefix"] == entries["_key"])
    return keyed.join(entries, cond, "left").select(
        "class", "owner_id", "external_id", "prefix", "fhir_system", "position"
    )


def registry_prefix_coverage(links: DataFrame, registry: DataFrame) -> DataFrame:
    """Per class and prefix: id rows, rows the registry resolves, and its entry count."""
    counted = (
        links.withColumn("prefix", curie_prefix(F.col("external_id")))
        .groupBy("class", "prefix")
        .agg(F.count(F.lit(1)).alias("id_rows"))
    )
    entries = (
        registry_entries(registry)
        .groupBy("_class", "_key")
        .agg(F.count(F.lit(1)).alias("_entries"))
    )
    cond = (counted["class"] == entries["_class"]) & (counted["prefix"] == entries["_key"])
    joined = counted.join(entries, cond, "left")
    n = F.coalesce(F.col("_entries"), F.lit(0)).cast("bigint")
    return joined.select(
        "class",
        "prefix",
        F.col("id_rows").cast("bigint").alias("id_rows"),
        F.when(n > 0, F.col("id_rows")).otherwise(F.lit(0)).cast("bigint").alias("resolved_rows"),
        n.alias("entries"),
    )


def owner_programs(study_program: DataFrame, subject: DataFrame) -> DataFrame:
    """``(class, owner_id, programs)``: a study's programs, and a subject's through its studies.

    Programs are de-duplicated as they are gathered (``collect_set`` keeps
    a set per task), so a subject id repeated across many rows still holds
    at most the distinct programs in memory.
    """
    pairs = study_program.select(F.col("Study_study_id").alias("study_id"), "program")
    studies = pairs.groupBy(F.col("study_id").alias("owner_id")).agg(
        F.collect_set("program").alias("programs")
    ).select(F.lit("study").alias("class"), "owner_id", "programs")
    subjects = (
        subject.select("subject_id", "study_id")
        .join(pairs, "study_id")
        .groupBy(F.col("subject_id").alias("owner_id"))
        .agg(F.collect_set("program").alias("programs"))
        .select(F.lit("subject").alias("class"), "owner_id", "programs")
    )
    return studies.unionByName(subjects)


def strict_end(pattern: Column) -> Column:
    """The pattern with each ``$`` that is an anchor made to mean the very end of the text.

    A ``$`` that is escaped or inside a character class is a plain character.

    Java's ``$`` also matches before a final line break, so ``x1`` followed
    by a newline would pass ``^x\\d+$``; a trailing newline is part of the
    value here, as it is for the CURIE rule.
    """
    before = r"(?:\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|[^\\\[$])*"
    return F.regexp_replace(pattern, rf"\G({before})\$", r"$1\\z")


def _rank_key(e: Column) -> Column:
    return F.struct(
        e["program"].isNull().alias("a"),
        e["value_pattern"].isNull().alias("b"),
        e["position"].alias("c"),
        e.alias("e"),
    )


def resolve_scoped_external_ids(
    links: DataFrame, registry: DataFrame, programs: DataFrame
) -> DataFrame:
    """One system per link row, chosen by program, then pattern, then position.

    Entries of each ``(class, prefix)`` group travel as one small array on a
    broadcast, so choosing among them is in-row work: filter the applying
    entries, sort them by precedence, take the first, and flag the choice
    ambiguous when an entry of equal precedence names another system.
    """
    keyed = links.withColumn("_prefix", curie_prefix(F.col("external_id"))).withColumn(
        "_rest", curie_rest(F.col("external_id"))
    )
    groups = (
        registry_entries(registry)
        .groupBy("_class", "_key")
        .agg(
            F.collect_list(
                F.struct("position", "program", "value_pattern", "fhir_system")
            ).alias("_entries")
        )
    )
    cond = (keyed["class"] == groups["_class"]) & (keyed["_prefix"] == groups["_key"])
    with_entries = keyed.join(groups, cond, "left")
    with_programs = with_entries.join(
        programs.select(F.col("class").alias("_pc"), F.col("owner_id").alias("_po"), "programs"),
        (F.col("class") == F.col("_pc")) & (F.col("owner_id") == F.col("_po")),
        "left",
    )

    def applies(e: Column) -> Column:
        program_ok = e["program"].isNull() | F.coalesce(
            F.array_contains(F.col("programs"), e["program"]), F.lit(False)
        )
        pattern_ok = e["value_pattern"].isNull() | F.coalesce(
            F.regexp_like(F.col("_rest"), e["value_pattern"]), F.lit(False)
        )
        return program_ok & pattern_ok

    applying = F.filter(F.col("_entries"), applies)
    ranked = F.sort_array(F.transform(applying, _rank_key))
    chosen = F.get(ranked, 0)
    ambiguous = F.exists(
        ranked,
        lambda r: (r["a"] == chosen["a"])
        & (r["b"] == chosen["b"])
        & ~r["e"]["fhir_system"].eqNullSafe(chosen["e"]["fhir_system"]),
    )
    return with_programs.select(
        "class",
        "owner_id",
        "external_id",
        chosen["e"]["fhir_system"].alias("fhir_system"),
        chosen["e"]["position"].alias("position"),
        F.coalesce(ambiguous, F.lit(False)).alias("ambiguous"),
    )


def check_curie_registry(registry: DataFrame) -> DataFrame:
    """``(position, problem)`` for each entry and problem found."""
    group = [F.col("class"), registry_key(F.col("curie_prefix"))]
    catch_all = F.col("program").isNull() & F.col("value_pattern").isNull()
    by_group = Window.partitionBy(*group)
    by_entry = Window.partitionBy(*group, F.col("program"), F.col("value_pattern"))
    marked = registry.select(
        "position",
        F.when(F.count(F.lit(1)).over(by_entry) > 1, F.lit("duplicate_entry")).alias("p1"),
        F.when(
            F.col("program").isNotNull() & ~F.col("program").isin(*PROGRAMS),
            F.lit("unknown_program"),
        ).alias("p2"),
        F.when(F.trim(F.col("curie_prefix")) == "", F.lit("empty_prefix")).alias("p3"),
        F.when(
            ~F.coalesce(F.col("fhir_system").rlike(r"(?is)^(http|https|urn):."), F.lit(False)),
            F.lit("non_absolute_uri"),
        ).alias("p4"),
        F.when(
            catch_all & (F.count_if(catch_all).over(by_group) > 1), F.lit("extra_catch_all")
        ).alias("p5"),
        F.when(
            catch_all
            & (F.max(F.when(~catch_all, F.col("position"))).over(by_group) > F.col("position")),
            F.lit("catch_all_not_last"),
        ).alias("p6"),
    )
    problems = F.array_compact(F.array(*[F.col(f"p{i}") for i in range(1, 7)]))
    return marked.select("position", F.explode(problems).alias("problem"))


def _links(spark: SparkSession, source_dir: str) -> DataFrame:
    return link_rows(
        read_source(spark, source_dir, "study_external_id"),
        read_source(spark, source_dir, "subject_external_id"),
    )


def resolve_all_external_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return resolve_all_external_ids(
        _links(spark, source_dir), read_source(spark, source_dir, "curie_registry")
    )


def registry_prefix_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return registry_prefix_coverage(
        _links(spark, source_dir), read_source(spark, source_dir, "curie_registry")
    )


def resolve_scoped_external_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    programs = owner_programs(
        read_source(spark, source_dir, "study_program"), read_source(spark, source_dir, "subject")
    )
    return resolve_scoped_external_ids(
        _links(spark, source_dir), read_source(spark, source_dir, "curie_registry"), programs
    )


def check_curie_registry_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return check_curie_registry(read_source(spark, source_dir, "curie_registry"))
