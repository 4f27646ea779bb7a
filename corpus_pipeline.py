"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage works on all documents that the one before it kept, and its result is
written as Parquet before the next one starts. A run that is given a folder of its
own goes on from the last complete stage when it is started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirloom.llm import mixing, pii, quality, simhash, tokens
from fhirloom.llm.corpus import read_table
from fhirloom.session import run_dir
from fhirloom.sources.store import read_current, write_version


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality counts and their language's perplexity band."""
    return quality.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.distinct_documents(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind."""
    return pii.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, each with its place, so that sources meet their target weights throughout."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with its language, source and place in the mix, and digests that prove they decode to its text."""
    named = docs.select(F.struct("doc_id", "lang", "source", "slot").alias("doc_id"), "text")
    encoded = tokens.round_trip(named, keep_ids=True)
    return encoded.select("doc_id.*", *[c for c in encoded.columns if c != "doc_id"])


STAGES = [
    ("quality", reject_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the result is to be read in the order of ``slot``.

    Stages that an earlier run on ``root`` completed are read, not repeated; a new
    corpus needs a new folder, which a run without ``root`` makes for itself.
    """
    root = root or run_dir(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        place = f"{root}/{name}"
        if read_current(spark, place) is None:
            write_version(stage(spark, docs, sf_dir), place)
        docs = read_current(spark, place)
    return docs
