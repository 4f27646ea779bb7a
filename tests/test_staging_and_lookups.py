import pytest

from fhirloom.plans import consent, lookups, research_study, staging
from fhirloom.reference_sql import render
from tests.sqlcheck import assert_same, duck

CASES = [
    (staging.stage_consent_job, "consent_staging"),
    (staging.stage_research_study_job, "research_study_staging"),
    (staging.stage_study_external_ids_job, "study_external_id_staging"),
    (staging.stage_biosample_as_text_job, "biosample_as_text"),
    (consent.consent_purpose_codings_job, "consent_purposes"),
    (consent.consent_extensions_job, "consent_extension_rows"),
    (research_study.study_identifier_rows_job, "study_identifier_candidates"),
    (research_study.study_identifiers_job, "study_identifier_lists"),
    (lookups.concept_mappings_job, "code_map_rows"),
    (lookups.codings_by_local_code_job, "codings_per_local_code"),
    (lookups.curie_prefixes_job, "external_id_prefixes"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), render(sql))


def test_curie_prefix_edge_cases(spark):
    from pyspark.sql import functions as F

    from fhirloom.functions.curie import curie_prefix

    # Made-up ids covering case, spaces, URLs, a leading colon and no colon.
    rows = [("ABC:1",), (" Abc :1",), ("abc:1:2",), ("https://example.org/x",), (":x",), ("abc",), (None,), ("\tT:1",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r.p for r in df.select(curie_prefix(F.col("v")).alias("p")).collect()]
    assert got == ["abc", "abc", "abc", "https", "", None, None, "\tt"]


def test_uri_or_curie_pattern(spark):
    from pyspark.sql import functions as F

    from fhirloom.functions.curie import fails_uri_or_curie

    good = ["A:b", "urn:x:y", "https://example.org", "A:b\u00a0c"]  # a no-break space is not ASCII white space
    bad = ["", "word", "A:", "1a:b", "A_B:c", "A:b c", "A:b\n"]
    df = spark.createDataFrame([(v,) for v in good + bad] + [(None,)], "v string")
    got = [r.f for r in df.select(fails_uri_or_curie(F.col("v")).alias("f")).collect()]
    assert got == [False] * len(good) + [True] * len(bad) + [False]
