"""Copies, resampling and divergence, against brute force."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from math import floor, log

import pytest

from fhirloom.llm import divergence, exact, resampling
from tests.llm.conftest import prose


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def _best(ids):
    return max((i for i in ids if i is not None), default=None)


def _check_copies(rows, found):
    groups = defaultdict(list)
    for i, text in rows:
        groups[_lower(text)].append(i)
    expected = Counter((i, _best(groups[_lower(t)]), len(groups[_lower(t)]), hashlib.sha256(_lower(t).encode()).hexdigest()) for i, t in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    kept = [r for r in found if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


@pytest.fixture(scope="module")
def copies():
    """Made-up texts that differ in capitals, in one byte far inside, or not at all."""
    long = prose(1, 30_000)
    rows = [(1, long), (2, long.upper().replace("É", "é").replace("Ï", "ï")), (3, long[:90_000] + "!" + long[90_001:]), (4, long + " "), (5, long)]
    rows += [(6, "É"), (7, "é"), (8, None), (9, ""), (None, ""), (None, "only here"), (10, "a" * 200_000), (11, "A" * 200_000), (11, "a" * 200_000)]
    return rows


def test_copies_against_comparing_whole_texts(spark, copies, documents, no_documents):
    found = exact.find_copies(spark.createDataFrame(copies, "doc_id long, text string").repartition(3)).collect()
    _check_copies(copies, found)
    _check_copies([(r.doc_id, r.text) for r in documents.collect()], exact.find_copies(documents).collect())
    assert exact.find_copies(no_documents).collect() == []


def test_identifiers_that_stand_for_two_chunks_are_drawn_anew(spark, copies):
    def weak(chunk, seed):
        return exact.chunk_id(chunk, seed) if seed > 1 else bytes(15) + exact.chunk_id(chunk, seed)[:1]

    rows = copies + [(100 + i, f"text {i}") for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert exact._verified_seed(frame, weak) == 2
    _check_copies(rows, exact.find_copies(frame, weak).collect())


def test_equal_passages_become_equal_chunks():
    import pyarrow as pa

    shared = prose(2, 20_000)
    first, second = (exact._cut(pa.array([prose(n, 500) + shared])) for n in (3, 4))
    parts = [{bytes(c.data[a:b]) for a, b in zip([0, *c.ends], c.ends)} for c in (first, second)]
    assert sum(map(len, parts[0] & parts[1])) > 0.8 * len(shared)
    assert all(len(p) <= exact.LONGEST for p in parts[0])


def test_one_row_of_each_text_stays(documents, texts):
    kept = exact.distinct_texts(documents)
    assert kept.columns == documents.columns
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[_lower(text)].append(i)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def _features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(text))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _resampled(rows, target, percent):
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    corpus = Counter(bucket(f) for _, text in rows for f in _features(text)[1])
    wanted = Counter(bucket(f) for text in target for f in _features(text)[1])
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    result = []
    for i, text in rows:
        words, features = _features(text)
        gains = [floor(1000 * log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in map(bucket, features)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        result.append([len(words) >= 20, i, len(features), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in result if r[0]), key=lambda r: (-r[4], r[1]))
    ranks = {id(r): n for n, r in enumerate(able[: len(able) * percent // 100], 1)}
    return Counter((*r[1:], ranks.get(id(r))) for r in result)


@pytest.mark.parametrize("head", [(1 << 15, 1 << 17), (4, 3)])
def test_resampling_against_plain_counts(spark, documents, no_documents, monkeypatch, head):
    monkeypatch.setattr(resampling, "HEAD_WORDS", head[0])
    monkeypatch.setattr(resampling, "HEAD_PAIRS", head[1])
    target = [prose(3, 300), None, "the onble Station, été"]
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(documents, frame, percent=40).collect()
    expected = _resampled([(r.doc_id, r.text) for r in documents.collect()], target, 40)
    assert Counter((r.doc_id, r.n_features, r.weight, r.score, r.rank) for r in found) == expected
    drawn = resampling.resampled_documents(documents, frame, percent=40)
    assert drawn.columns == documents.columns
    assert {r.doc_id for r in drawn.collect()} == {r.doc_id for r in found if r.rank}
    assert resampling.resample(no_documents, frame).collect() == []
    assert len(resampling.resample(documents, no_documents).collect()) == len(found)


def test_what_is_frequent_is_never_thinned_out():
    counts = Counter({i: 1 for i in range(1000)} | {"x": 400, "y": 300})
    thinned = resampling._thinned(counts, 10)
    assert len(thinned) <= 10 and set(thinned) >= {"x", "y"}


def _audit(rows, least, top):
    terms = lambda text: re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", _lower(text))
    holding, used, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        groups[lang].add(source)
        holding[lang].update(set(terms(text)))
        used[lang, source].update(terms(text))
    result = []
    for lang, sources in groups.items():
        kept = {t for t, n in holding[lang].items() if n >= least}
        total = {s: sum(used[lang, s][t] for t in kept) + 2 * len(kept) for s in sources}
        share = lambda n, of: 1 + 10**9 * (n + 2) // of
        f = lambda p, q: (p - q) ** 2 // (p + q)
        whole = Counter({t: sum(used[lang, s][t] for s in sources) for t in kept})
        for s in sources:
            p = {t: share(used[lang, s][t], total[s]) for t in kept}
            pairs = [(sum(f(p[t], share(used[lang, o][t], total[o])) for t in kept), o) for o in sources - {s}]
            q = {t: share(whole[t], whole.total() + 2 * len(kept)) for t in kept}
            own = [(f(p[t], q[t]), t) for t in kept if used[lang, s][t] and p[t] > q[t]]
            for part, found in (("pair", pairs), ("term", own)):
                ranked = sorted(found, key=lambda v: (-v[0], v[1].encode()))
                result += [(lang, s, part, item, value, n) for n, (value, item) in enumerate(ranked, 1) if part == "pair" or n <= top]
    return sorted(result)


@pytest.mark.parametrize("block, held", [(1 << 20, 1 << 19), (25, 5)])
def test_divergence_against_plain_counts(spark, documents, no_documents, monkeypatch, block, held):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", block)
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    rows = [(r.lang or "", r.source or "", r.text or "") for r in documents.collect()]
    # Made-up languages: one whose name begins with another's, one of a single word, one without any.
    rows += [("a\0b", "s1", "the the naïve of"), ("a\0b", "s2", "the naïve"), ("z", "s1", "Été"), ("z", "s3", "ÉTÉ été"), ("none", "s1", "1 2"), ("none", "s2", "")]
    frame = spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)
    assert sorted(map(tuple, divergence.audit(frame, 2, 7).collect())) == _audit(rows, 2, 7)
    if block > 25:
        assert sorted(map(tuple, divergence.audit(documents).collect())) == _audit(rows[: documents.count()], 10, 10)
        assert divergence.audit(no_documents).collect() == []


def test_shares_of_large_counts_are_exact():
    import numpy as np

    n, total = np.array([[2, 10**15 // 3], [7 * 10**12 + 1, 4]]), np.array([9 * 10**15, 10**15 // 3])
    assert divergence.shares(n, total).tolist() == [[1 + 10**9 * a // b for a, b in zip(row, total.tolist())] for row in n.tolist()]


def test_transducer_numbers_exactly_its_terms():
    import numpy as np

    terms = sorted({w.encode() for w in prose(1, 400).replace(",", "").split()} | {b"a", b"ab", "é".encode()})
    made = divergence.build_transducer(terms)
    tried = terms + [t[:-1] for t in terms if len(t) > 1] + [t + b"x" for t in terms]
    ends = np.cumsum([len(t) for t in tried])
    data = np.frombuffer(b"".join(tried), np.uint8).astype(np.int64)
    found = divergence.places(made, data, np.concatenate([[0], ends[:-1]]), ends, np.array([[made.start, 0]] * len(tried)))
    assert found.tolist() == [terms.index(t) if t in terms else -1 for t in tried]
    assert len(made.final) < sum(map(len, terms)) / 2
