import pytest

from fhirloom.config import BuildConfig
from fhirloom.plans.consent import build_consent_resources_job
from fhirloom.plans.research_study import build_research_study_resources_job
from fhirloom.reference_sql import render
from tests.sqlcheck import assert_same, duck


@pytest.fixture(params=["small", "odd"])
def source(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def test_consent_matches_reference_sql(spark, source):
    df = build_consent_resources_job(spark, source)
    assert_same(df, duck(source), render("consent_resources", BuildConfig()))


def test_research_study_matches_reference_sql(spark, source):
    df = build_research_study_resources_job(spark, source)
    assert_same(df, duck(source), render("research_study_resources", BuildConfig()))
