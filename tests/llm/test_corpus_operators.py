"""Operators on the whole corpus, against brute force."""

from collections import Counter
from math import log

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fhirloom.llm import components, mixing, sharding, simhash, substrings, warc
from tests.llm.conftest import prose


def test_shards_are_a_permutation(documents, no_documents):
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = sharding.shard_rows(documents, order, shards=4).collect()
    sizes = Counter(r.shard for r in rows)
    assert set(sizes) == set(range(4)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    again = sharding.shard_rows(documents.repartition(7), order, shards=4).collect()
    assert Counter((r.doc_id, r.shard, r.slot) for r in rows) == Counter((r.doc_id, r.shard, r.slot) for r in again)
    assert sharding.shard_rows(no_documents, order).collect() == []


@pytest.mark.parametrize("n", [1, 2, 5, 64, 1000, 1025])
def test_feistel_permutes_every_size(spark, n):
    placed = spark.range(n).select(sharding.permuted(F.col("id"), n).alias("p")).collect()
    assert sorted(r.p for r in placed) == list(range(n))


def test_targets_share_the_excess():
    assert mixing.targets([10, 10], [1, 1]) == [10, 10]
    assert mixing.targets([1, 99], [3, 1]) == [3, 97]
    assert mixing.targets([0, 6], [1, 1]) == [0, 6]
    assert mixing.targets([], []) == []


def test_mix_meets_its_targets(documents, no_documents, texts):
    rows = mixing.mixed_sizes(documents).collect()
    assert len(rows) == len(texts) + 1
    assert all(r.taken <= 3 * r.size and r.size == len((texts[r.doc_id] or "").encode().split()) for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - t) <= 8 * mixing.BLOCK_WORDS for s, t in target.items())
    assert sorted(rows) == sorted(mixing.mixed_sizes(documents.repartition(5)).collect())
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == [*documents.columns, "slot"]
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(r.text.encode().split())
        assert texts[r.doc_id].startswith(r.text)
    expected = Counter()
    for r in rows:
        expected[r.doc_id] += r.taken
    assert words == +expected
    assert mixing.mixed_sizes(no_documents).collect() == [] and mixing.mixed_documents(no_documents).collect() == []


def test_every_stretch_of_the_mix_meets_the_weights(spark):
    # Made-up texts of three sources, the first of which is taken more than once.
    sizes = {"a": 40, "b": 160, "c": 400}
    rows = [(f"{s}{i}", prose(i, 33 + i % 50), s) for s, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id string, text string, source string")
    mixed = mixing.mixed_documents(frame).orderBy("slot").collect()
    words = [(r.source, len(r.text.encode().split())) for r in mixed]
    total = Counter()
    for source, n in words:
        total[source] += n
    so_far = Counter()
    for source, n in words:
        so_far[source] += n
        done = so_far.total() / total.total()
        assert all(abs(so_far[s] - done * total[s]) <= 8 * mixing.BLOCK_WORDS for s in sizes)
    assert len({r.slot for r in mixed}) == len(mixed)
    assert sorted(mixed) == sorted(mixing.mixed_documents(frame.repartition(7)).collect())


def _classes(values: dict, linked) -> dict:
    found = {}
    for i in sorted(values):
        todo = [] if i in found else [i]
        while todo:
            x = todo.pop()
            if x not in found:
                found[x] = i
                todo += [j for j in values if j not in found and linked(values[x], values[j])]
    return found


def test_near_duplicates_against_all_pairs(documents, no_documents, texts):
    expected = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    rows = simhash.near_duplicates(documents).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == expected
    classes = _classes(expected, lambda a, b: (a ^ b).bit_count() <= 3)
    assert len(rows) == len(texts) + 1 and {r.doc_id: r.component_id for r in rows} == classes
    kept = simhash.distinct_documents(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(classes.values()))
    assert simhash.near_duplicates(no_documents).collect() == []


def test_documents_without_an_id_of_their_own_are_kept(spark):
    a, b, c, d = (prose(i, 100) for i in range(4))
    rows = [(None, a), (None, a), (None, b), (1, c), (2, c), (2, d), (2, d), (None, d)]
    kept = simhash.distinct_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (None, b), (1, c), (2, d)])


@pytest.mark.parametrize("distance, block", [(0, 4096), (1, 4096), (3, 5), (4, 4096)])
def test_links_keep_fingerprints_connected(spark, monkeypatch, distance, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw = np.random.default_rng(distance)
    values = set()
    for centre in draw.integers(0, 2**63, 20):
        for _ in range(15):
            values.add(int(centre) ^ sum(1 << int(b) for b in draw.choice(63, draw.integers(0, 4), replace=False)))
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in components.components(simhash.links(frame, distance)).collect()}
    expected = _classes({v: v for v in values}, lambda a, b: (a ^ b).bit_count() <= distance)
    assert {v: roots.get(v, v) for v in values} == expected


def test_thresholds_follow_the_pigeonhole_principle():
    for n in (10, 10**5, 10**9):
        planned = simhash.plan((np.eye(64) + 1) * n / 4, n)
        assert sum(t + 1 for _, t in planned) == simhash.DISTANCE + 1


def test_repeated_text_is_removed_to_the_byte(documents, no_documents, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = np.zeros(len(raw), bool)
        for s in range(len(raw) - 99):
            if raw[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(raw[s : s + 100])
        runs = int(np.diff(gone, prepend=False).sum() + gone[-1:].sum()) // 2 if len(raw) else 0
        expected[i] = (len(raw), int(gone.sum()), runs, bytes(np.frombuffer(raw, np.uint8)[~gone]))
    rows = substrings.without_repeats(documents).collect()
    assert len(rows) == len(texts) + 1
    assert all((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id] for r in rows)
    assert substrings.without_repeats(no_documents).collect() == []


def test_a_lead_dealt_to_several_tasks_gives_the_same_result(spark, monkeypatch):
    passage = "".join(chr(97 + (i * i + i // 7) % 26) for i in range(150))
    rows = [(i, f"{i * 7919 % 1000:05d}" * 30 + passage + f"{i:04d}" * 30) for i in range(60)]
    frame = spark.createDataFrame(rows + rows[:1], "doc_id long, text string")  # the first row comes twice
    whole = sorted(substrings.without_repeats(frame).collect())
    monkeypatch.setattr(substrings, "GROUP", 5)
    assert sorted(substrings.without_repeats(frame).collect()) == whole
    assert all(r.n_removed >= 150 for r in whole if r.doc_id > 0)


def test_archives_read_back_as_written(spark, tmp_path):
    # Made-up pages.
    large, small = "<p>é</p>" * 200, "<p>x</p>"
    html = {1: large, 2: small, 3: large, 4: None, 5: small, 6: large, 7: "y" * 1000, 8: "y" * 999}
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.example/{i} b", h, "x") for i, h in html.items()], "page_id long, url string, html string, digest string")
    root = warc.write_archives(pages, str(tmp_path / "a"), roll_bytes=600)
    rows = {r.page_id: r for r in warc.read_archives(spark, root).collect()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {1: 6, 3: 6}
    assert all(bytes(rows[i].payload) == (html[i] or "").encode() for i in (2, 4, 5, 6, 7, 8))
    assert all(r.payload_bytes == len((html[i] or "").encode()) for i, r in rows.items())
    files = {p.name: p.read_bytes() for p in (tmp_path / "a").glob("*.gz")}
    warc.write_archives(pages, str(tmp_path / "b"), roll_bytes=600)
    assert files == {p.name: p.read_bytes() for p in (tmp_path / "b").glob("*.gz")} and len(files) > 1
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0), str(tmp_path / "c"))).collect() == []


def test_pipeline_stages_keep_the_columns(spark, documents, sf_small):
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == documents.columns + ["slot"] * (name == "mixing")
    result = corpus_pipeline.run(spark, sf_small).collect()
    assert result and all(r.n_tokens == len(r.ids) and r.slot >= 0 for r in result)
    known = {(r.doc_id, r.lang, r.source) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    assert {(r.doc_id, r.lang, r.source) for r in result} <= known


def test_a_broken_pipeline_goes_on_where_it_stopped(spark, sf_small, tmp_path, monkeypatch):
    calls = []

    def keep(name):
        return name, lambda spark, docs, sf_dir: calls.append(name) or docs.limit(5)

    def fail(spark, docs, sf_dir):
        raise RuntimeError("made up for this test")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [keep("a"), keep("b"), ("c", fail), keep("d")])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, sf_small, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [keep(n) for n in "abcd"])
    assert corpus_pipeline.run(spark, sf_small, str(tmp_path)).count() == 5
    assert calls == ["a", "b", "c", "d"]


def test_archives_do_not_depend_on_partitions(spark, tmp_path):
    # Made-up pages, enough for many parts, one of them with a null id.
    pages = spark.range(40_000).selectExpr("nullif(id, 77) AS page_id", "concat('http://a.example/', id) AS url", "repeat(md5(cast(id % 30000 AS string)), 1 + id % 40) AS html")
    files = []
    for name, rows in (("a", pages.repartition(5)), ("b", pages.repartition(13, "url"))):
        root = warc.write_archives(rows, str(tmp_path / name), roll_bytes=100_000)
        files.append({p.name: p.read_bytes() for p in (tmp_path / name).glob("*.gz")})
    assert files[0] == files[1] and len(files[0]) > warc.LEAST_PARTS
    back = warc.read_archives(spark, root)
    assert back.rdd.getNumPartitions() == len(files[0])
    joined = back.join(pages, back.page_id.eqNullSafe(pages.page_id)).selectExpr("payload_digest = sha1(html) AS same", "payload_bytes = length(html) AS long")
    assert joined.where("same and long").count() == 40_000
