import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fhirloom.functions.curie import curie_prefix, curie_rest, fails_uri_or_curie

ALPHABET = "aAzZ09+.-_:/ \t\n\r\x0b\x0cé "
PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9+.\-]*:[^ \t\n\x0b\x0c\r]+")


def expected_prefix(s):
    if s is None or ":" not in s:
        return None
    return s.split(":", 1)[0].lower().strip(" ")


def expected_failure(s):
    return s is not None and PATTERN.fullmatch(s) is None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=50, max_size=200))
def test_curie_functions_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v",
        curie_prefix(F.col("v")).alias("p"),
        curie_rest(F.col("v")).alias("r"),
        fails_uri_or_curie(F.col("v")).alias("f"),
    ).collect()
    for r in rows:
        assert r.p == expected_prefix(r.v), r.v
        assert r.r == (r.v.split(":", 1)[1] if r.v is not None and ":" in r.v else None), r.v
        assert r.f == expected_failure(r.v), r.v
