"""Headed CSV: written so that every text value reads back exactly.

Quotes are doubled, and outer spaces are kept on write and read. NULL and
the empty string are both written as an empty field and read back as NULL,
which is how seed files mark a missing value.

``read_csv`` is for trusted files, whose values may span lines. Files from others
go through ``load_csv``: it takes one row per line, reads a large file in many
tasks, and keeps every line that it cannot take, with its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fhirloom.sources.store import write_version

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    df: DataFrame, path: str, line_sep: str | None = None, quote_all: bool = False
) -> str | None:
    """Write ``df`` as a headed CSV folder, all values as text.

    An empty table writes nothing (Spark would still write a header-only
    file) and gives None.
    """
    if df.isEmpty():
        return None
    opts = dict(CSV_OPTIONS, emptyValue="", nullValue="")
    if line_sep:
        opts["lineSep"] = line_sep
    if quote_all:
        opts["quoteAll"] = "true"
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    text.write.mode("errorifexists").options(**opts).csv(path)
    return path


def read_csv(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """Read a headed CSV, binding columns by header name, not position.

    Every column is read as text first (no inference turns ``0000101``
    into a number), then selected by name and cast to its declared type
    with ``try_cast``, so a bad value becomes NULL instead of failing.
    """
    if path is None:
        return spark.createDataFrame([], schema)
    raw = spark.read.options(**CSV_OPTIONS, multiLine="true", inferSchema="false").csv(path)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            value = F.col(f"`{f.name}`")
            value = F.when(value != "", value)
            value = value if f.dataType == T.StringType() else value.try_cast(f.dataType)
        else:
            value = F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return raw.select(*cols)


#: A field as ``write_csv`` writes it: quoted, with inner quotes doubled, or without any quote.
_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
#: Separates nothing in practice; a line that has it is still kept whole, as a corrupt record.
_NEVER = "\u0001"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files at ``path`` but their headers and blank ones, unchanged, as ``line``."""
    whole = {"header": "true", "sep": _NEVER, "quote": "", "columnNameOfCorruptRecord": "_whole", "enforceSchema": "true"}
    rows = spark.read.schema("_line string, _whole string").options(**whole).csv(path)
    return rows.select(F.coalesce("_whole", "_line").alias("line"))


def parse_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` and ``rejected_line``, one row per line of a headed CSV.

    A line is taken if its quotes are balanced, it has as many fields as the
    header, every value casts to its declared type, and no column declared as not
    nullable is empty. Any other line gives its text as ``rejected_line`` and NULL
    elsewhere. Spark's own parser would mend such lines by guessing: it reads on
    after a missing quote and leaves surplus fields out.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    lines = _lines(spark, path)
    shape = F.col("line").rlike(f"^{_FIELD}(?:,{_FIELD}){{{len(header) - 1}}}$(?!\\n)")
    fields = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(f",({_FIELD})"), F.lit(1))
    split = lines.select("line", F.when(shape, fields).alias("fields"))

    def text(name: str) -> Column:
        if name not in header:
            return F.lit(None).cast("string")
        raw = F.get("fields", F.lit(header.index(name)))
        bare = F.when(raw.startswith('"'), F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).otherwise(raw)
        return F.when(bare != "", bare)

    texts = split.select("line", F.col("fields").isNotNull().alias("sound"), *[text(f.name).alias(f.name) for f in schema.fields])
    broken = ~F.col("sound")
    for f in schema.fields:
        missing = F.col(f.name).try_cast(f.dataType).isNull()
        broken |= missing if not f.nullable else missing & F.col(f.name).isNotNull()
    return texts.select(
        *[F.when(~broken, F.col(f.name).try_cast(f.dataType)).alias(f.name) for f in schema.fields],
        F.when(broken, F.col("line")).alias("rejected_line"),
    )


def load_csv(spark: SparkSession, path: str, schema: T.StructType, root: str) -> DataFrame:
    """Store the lines of a CSV under ``root``, sound and rejected ones apart, and return all of them.

    Rows of ``parse_csv`` land in the folder ``status=accepted`` or
    ``status=rejected``, in one pass over the file.
    """
    parsed = parse_csv(spark, path, schema)
    status = F.when(F.col("rejected_line").isNull(), "accepted").otherwise("rejected")
    stored = write_version(parsed.withColumn("status", status), root, partition_by=["status"])
    return spark.read.schema(parsed.schema).parquet(stored).select(*parsed.columns)
