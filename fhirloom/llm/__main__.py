"""Run one corpus job from the command line and write its result.

    spark-submit --py-files fhirloom.zip -m fhirloom.llm find_copies /data/corpus --out /shared/results/copies

The folder holds ``documents.parquet`` and whatever else the job reads. The result
is written by the executors as Parquet, or only counted if ``--out`` is left out.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fhirloom.llm import (
    divergence,
    exact,
    language,
    mixing,
    pii,
    quality,
    resampling,
    search,
    sharding,
    simhash,
    substrings,
    tokens,
    warc,
)

JOBS = {
    "archive_pages": warc.archive_pages_job,
    "audit_sources": divergence.audit_sources_job,
    "find_copies": exact.find_copies_job,
    "find_personal_data": pii.find_personal_data_job,
    "identify_languages": language.identify_languages_job,
    "judge_documents": quality.judge_documents_job,
    "mix_documents": mixing.mix_documents_job,
    "near_duplicate_documents": simhash.near_duplicate_documents_job,
    "remove_repeats": substrings.remove_repeats_job,
    "resample_documents": resampling.resample_documents_job,
    "search_documents": search.search_documents_job,
    "shard_documents": sharding.shard_documents_job,
    "tokenize_documents": tokens.tokenize_documents_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fhirloom.llm", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("corpus_dir", help="folder holding <table>.parquet for each table that the job reads")
    parser.add_argument("--out", help="new folder to write the result to")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fhirloom-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.corpus_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
