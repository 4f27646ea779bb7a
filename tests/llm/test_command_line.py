from fhirloom.llm.__main__ import main


def test_a_corpus_job_writes_its_result(spark, sf_small, tmp_path, capsys):
    assert main(["find_personal_data", sf_small, "--out", str(tmp_path / "found")]) == 0
    documents = spark.read.parquet(f"{sf_small}/documents.parquet").count()
    assert spark.read.parquet(str(tmp_path / "found")).count() == documents
    assert main(["find_personal_data", sf_small]) == 0
    assert f"find_personal_data: {documents} rows" in capsys.readouterr().out
