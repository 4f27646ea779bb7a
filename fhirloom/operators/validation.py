"""Structural validation of documents, one row per problem found.

Documents are read as VARIANT values, which hold whatever keys they have, and
walked from the top with higher-order functions. So empty values are found under
keys that no schema lists, and the whole check stays inside Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How far down documents are walked in search of empty values; a value that holds more is itself reported.
DEPTH = 16
REQUIRED = {
    "Consent": ("resourceType", "id", "status", "scope", "provision"),
    "ResearchStudy": ("resourceType", "id", "status"),
}
# Status codes FHIR R4 allows for each resource type.
STATUSES = {
    "Consent": ("draft", "proposed", "active", "rejected", "inactive", "entered-in-error"),
    "ResearchStudy": (
        "active",
        "administratively-completed",
        "approved",
        "closed-to-accrual",
        "closed-to-accrual-and-intervention",
        "completed",
        "disapproved",
        "in-review",
        "temporarily-closed-to-accrual",
        "temporarily-closed-to-accrual-and-intervention",
        "withdrawn",
    ),
}


PROBLEMS = "array<struct<path: string, problem: string>>"


def problem(path: Column, name: str) -> Column:
    return F.struct(path.alias("path"), F.lit(name).alias("problem"))


def _members(value: Column, path: Column) -> Column:
    """``(path, value)`` of all that an object or array holds; NULL for any other value."""
    def named(entry: Column) -> Column:
        below = F.when(path == "", entry["key"]).otherwise(F.concat(path, F.lit("."), entry["key"]))
        return F.struct(below.alias("path"), entry["value"].alias("value"))

    def numbered(element: Column, i: Column) -> Column:
        return F.struct(F.concat(path, F.lit("["), i.cast("string"), F.lit("]")).alias("path"), element.alias("value"))

    return F.coalesce(
        F.transform(F.map_entries(value.try_cast("map<string, variant>")), named),
        F.transform(value.try_cast("array<variant>"), numbered),
    )


def empty_values(value: Column, path: Column, depth: int = DEPTH) -> Column:
    """Problems for every empty array and empty string under ``value``, however it is nested."""
    empty = F.array(problem(path, "empty"))
    if depth:
        below = F.flatten(F.transform(_members(value, path), lambda m: empty_values(m["value"], m["path"], depth - 1)))
    else:
        below = F.when(F.size(_members(value, path)) > 0, F.array(problem(path, "too_deep")))
    return F.when(F.size(value.try_cast("array<variant>")) == 0, empty).otherwise(
        F.coalesce(below, F.when(value.try_cast("string") == "", empty), F.array().cast(PROBLEMS))
    )


def validate_resources(resources: DataFrame) -> DataFrame:
    """``(id, resource_type, path, problem)`` for every problem of every row.

    Text that is no JSON object lacks all of its required keys.
    """
    # Most documents are not walked, since their text shows that nothing in them is empty.
    suspect = F.col("resource").rlike(r'""|\[\s*\]')
    parsed = resources.select("id", "resource_type", F.try_parse_json("resource").alias("d"), suspect.alias("suspect"))

    def text(key: str) -> Column:
        return F.try_variant_get("d", f"$.{key}", "string")

    rtype = F.col("resource_type")
    checks: list[Column] = []
    for rt, keys in REQUIRED.items():
        for k in keys:
            checks.append(F.when((rtype == rt) & text(k).isNull(), problem(F.lit(k), "missing")))
    for key, column, name in (("id", "id", "id_mismatch"), ("resourceType", "resource_type", "type_mismatch")):
        differs = text(key).isNotNull() & ~text(key).eqNullSafe(F.col(column))
        checks.append(F.when(differs, problem(F.lit(key), name)))
    for rt, codes in STATUSES.items():
        wrong = (rtype == rt) & text("status").isNotNull() & ~text("status").isin(*codes)
        checks.append(F.when(wrong, problem(F.lit("status"), "bad_status")))
    empties = F.when(F.col("suspect"), empty_values(F.col("d"), F.lit(""))).otherwise(F.array().cast(PROBLEMS))
    found = F.concat(F.array_compact(F.array(*checks)), F.coalesce(empties, F.array().cast(PROBLEMS)))
    return parsed.select("id", "resource_type", F.inline(found))
