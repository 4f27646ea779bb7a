import json

from fhirloom.plans import exports
from fhirloom.reference_sql import render
from tests.sqlcheck import assert_same, duck


def test_json_lines_match_reference_sql(spark, odd_dir):
    assert_same(exports.export_resource_table_json_job(spark, odd_dir), duck(odd_dir), render("resource_table_json_lines"))


def test_json_lines_keep_nulls_and_nest(spark, odd_dir):
    lines = [json.loads(r.line) for r in exports.export_resource_table_json_job(spark, odd_dir).collect()]
    assert all(set(d) == {"id", "resource_type", "access_policy_id", "resource"} for d in lines)
    assert any(d["access_policy_id"] is None for d in lines)
    assert all(isinstance(d["resource"], dict) for d in lines)


def test_payloads_match_reference_sql(spark, odd_dir):
    assert_same(exports.export_resource_payloads_ndjson_job(spark, odd_dir), duck(odd_dir), render("resource_payload_lines"))


def test_payload_file_cap_only_splits_files(spark, sf_small):
    import glob

    from fhirloom.session import run_dir
    from fhirloom.sources.export import export_payloads, read_payloads

    root = run_dir(spark, "cap-test")
    stored = exports.stored_resources(spark, sf_small, f"{root}/table")
    path = export_payloads(stored.repartition(1), f"{root}/out", records_per_file=7)
    files = glob.glob(f"{path}/resource_type=Consent/*.txt")
    assert len(files) > 1
    assert all(sum(1 for _ in open(f)) <= 7 for f in files)
    back = read_payloads(spark, path)
    assert sorted((r.resource_type, r.line) for r in back.collect()) == sorted(
        (r.resource_type, r.resource) for r in stored.collect()
    )


def test_csv_round_trip_matches_reference_sql(spark, odd_dir):
    assert_same(exports.write_tables_csv_job(spark, odd_dir), duck(odd_dir), render("policy_csv_round_trip"))


def test_csv_keeps_awkward_values(spark):
    from fhirloom.catalog import ACCESS_POLICY
    from fhirloom.session import run_dir
    from fhirloom.sources.csv import read_csv, write_csv

    # Made-up values with commas, quotes, newlines, CRLF and outer spaces.
    awkward = ['a,b', 'say "hi"', "line1\nline2", "  padded  ", "crlf\r\nend", "", None, "trailing\n"]
    rows = [(v, v, None, None, None, None, None) for v in awkward]
    df = spark.createDataFrame(rows, ACCESS_POLICY.schema)
    back = read_csv(spark, write_csv(df, f"{run_dir(spark, 'csv-test')}/t"), ACCESS_POLICY.schema)
    got = sorted((r.access_policy_id or "<null>") for r in back.collect())
    want = sorted((v if v else "<null>") for v in awkward)
    assert got == want


def test_empty_table_writes_no_rows(spark):
    from fhirloom.catalog import ACCESS_POLICY
    from fhirloom.session import run_dir
    from fhirloom.sources.csv import read_csv, write_csv

    empty = spark.createDataFrame([], ACCESS_POLICY.schema)
    path = write_csv(empty, f"{run_dir(spark, 'csv-empty')}/t")
    assert read_csv(spark, path, ACCESS_POLICY.schema).count() == 0


def test_catalog_table_binds_by_name(spark, odd_dir):
    from fhirloom.sources.tables import publish_view, read_catalog_table, read_source

    policies = read_source(spark, odd_dir, "access_policy")
    publish_view(policies.select(*reversed(policies.columns)).drop("website"), "policies_reordered")
    back = read_catalog_table(spark, "policies_reordered", "access_policy")
    assert back.columns == policies.columns
    assert back.where("website IS NOT NULL").count() == 0
    assert sorted(r.access_policy_id for r in back.collect()) == sorted(r.access_policy_id for r in policies.collect())


def test_compressed_payloads_read_back(spark, sf_small):
    import glob

    from fhirloom.session import run_dir
    from fhirloom.sources.export import export_payloads, read_payloads

    root = run_dir(spark, "gzip-test")
    stored = exports.stored_resources(spark, sf_small, f"{root}/table")
    path = export_payloads(stored, f"{root}/out", compression="gzip")
    assert glob.glob(f"{path}/resource_type=ResearchStudy/*.gz")
    back = read_payloads(spark, path)
    assert sorted((r.resource_type, r.line) for r in back.collect()) == sorted(
        (r.resource_type, r.resource) for r in stored.collect()
    )


def test_broken_csv_lines_keep_their_text(spark, tmp_path):
    from pyspark.sql import types as T

    from fhirloom.sources.csv import load_csv

    # Made-up file: columns in another order than declared, one of them not declared, and lines with every defect.
    sound = {
        '"a, b","x",7,': (7, "a, b", None), '" q""q ",,"08",""': (8, ' q"q ', None), ",,9,": (9, None, None),
        '"' + "long " * 20_000 + '",,10,2.5': (10, "long " * 20_000, 2.5), "café \x01,,11,": (11, "café \x01", None),
    }
    broken = ['"a,"x",7,', 'a,x,7,,', "a,x,7", "a,x,seven,", "a,x,,", 'a"b,x,7,', "a,x,7,much", "a,x,7.5,", '"a"b,x,7,', "no\x01pe", "name,extra,n,size"]
    lines = ["name,extra,n,size", *sound, *broken]
    (tmp_path / "in.csv").write_bytes("\r\n".join(lines).encode() + b"\r\n")
    schema = T.StructType([T.StructField("n", T.LongType(), False), T.StructField("name", T.StringType()), T.StructField("size", T.DoubleType()), T.StructField("absent", T.StringType())])
    found = load_csv(spark, str(tmp_path / "in.csv"), schema, str(tmp_path / "out"))
    expected = [(*values, None, None) for values in sound.values()] + [(None, None, None, None, line) for line in broken]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    stored = spark.read.parquet(next(iter((tmp_path / "out" / "data").iterdir())).as_posix())
    assert {r.status: r["count"] for r in stored.groupBy("status").count().collect()} == {"accepted": len(sound), "rejected": len(broken)}
