"""Operators on single texts, against plain Python."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from fhirloom.llm import language, pii, quality, tokens
from tests.llm.conftest import prose


def test_encoding_equals_that_of_the_whole_text(documents, texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS_FILE), "rb") as file:
        encoding = tokens._encoding(file.read())
    for size, overlap in ((600, 80), (tokens.CHUNK, tokens.OVERLAP)):
        encoded = tokens.encode(documents, chunk=size, overlap=overlap)
        rows = encoded.collect()
        assert len(rows) == len(texts) + 1
        assert all(r.ids == encoding.encode_ordinary(texts[r.doc_id] or "") for r in rows)
    decoded = tokens.decode(encoded).collect()
    assert all(bytes(r.data).decode() == (texts[r.doc_id] or "") for r in decoded)


def test_encoding_of_an_empty_table(no_documents):
    assert tokens.round_trip(no_documents).collect() == []


PERSONAL = {
    "email": ("write to a.b@c.example.org.", "a@b", "x@y.z@w.v"),
    "ip": ("at 10.0.0.255 now", "at 10.0.0.256 now", "1.2.3.4.5.6.7.8", "000001.1.1.1"),
    "card": ("4539 1488 0343 6467", "4539 1488 0343 6468", "4539-1488-0343-6467 1"),
    "phone": ("+1 (614) 555-8001 x", "+1 614", "+49 30 1234567890123"),
}
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _expected(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m.group() if c.isdigit()]
            doubled = sum(n if i % 2 == 0 else n * 2 - 9 * (n > 4) for i, n in enumerate(reversed(digits)))
            fits = {
                "email": True,
                "ip": all(len(n.lstrip("0")) <= 3 and int(n) <= 255 for n in m.group().split(".")) if kind == "ip" else True,
                "card": 13 <= len(digits) <= 19 and doubled % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_personal_data_against_plain_patterns(spark, documents, texts):
    # Made-up personal data.
    cases = dict(enumerate(t for group in PERSONAL.values() for t in group))
    cases |= {i + 100: t or "" for i, t in texts.items()}
    cases[99] = "é🙂 " + "1" * 20_000 + "a" * 20_000 + " a@b.cd " + ".1" * 5000
    frame = spark.createDataFrame(list(cases.items()), "doc_id long, text string")
    basic = {k.name for k in pii.BASE}
    for r in pii.find_personal_data(frame).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in basic] == _expected(cases[r.doc_id]), r.doc_id


def test_context_and_checksums_decide_ambiguous_spans(spark):
    # Made-up account number, secrets and personal data.
    cases = {
        0: "pay to GB82 WEST 1234 5698 7654 32 today",
        1: "pay to GB82 WEST 1234 5698 7654 33 today",
        2: "her SSN is 078-05-1120",
        3: "order 078-05-1120 shipped",
        4: 'token = "' + "0a" * 20 + '"',
        5: "commit " + "0a" * 20,
        6: "mail a@b.org or call +1 (614) 555-8001",
        7: None,
    }
    frame = spark.createDataFrame(list(cases.items()), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(frame).collect()}
    assert masked[0] == "pay to <iban> today"
    assert masked[2] == "her SSN is <national_id>"
    assert masked[4] == 'token = "<secret>"'
    assert masked[6] == "mail <email> or call <phone>"
    assert all(masked[i] == cases[i] for i in (1, 3, 5, 7))


def test_account_numbers_end_where_their_country_says(spark):
    # Specimen account numbers, put into made-up text.
    numbers = [
        "BE68 5390 0754 7034",
        "AT61 1904 3002 3457 3201",
        "ES91 2100 0418 4502 0005 1332",
        "SE45 5000 0000 0583 9825 7466",
        "PL61 1090 1014 0000 0712 1981 2874",
        "NO93 8601 1117 947",
        "BE68539007547034",
    ]
    around = ["{} BIC GKCC", "{} 12 days", "{}", "REF {} {} VAT", "ID42 {} A"]
    cases = [(text.replace("{}", n), text.replace("{}", "<iban>")) for n in numbers for text in around]
    frame = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in pii.mask_personal_data(frame).collect()} == {i: c[1] for i, c in enumerate(cases)}


def test_masking_keeps_rows_and_columns(documents, no_documents):
    assert pii.mask_personal_data(documents).columns == documents.columns
    assert pii.mask_personal_data(documents).count() == documents.count()
    assert pii.mask_personal_data(no_documents).collect() == []


def test_quality_counts():
    assert quality.text_counts("a b c a b c\nx#|\nx#|\n \n \n") == (8, 12, 4, 1, 6)
    assert quality.text_counts("a a a a") == (4, 4, 0, 0, 4)
    assert quality.text_counts(" ") == (1, 1, 0, 0, 0)
    assert quality.text_counts("") == (0, 0, 0, 0, 0)


def plain_probability(counts, discounts, gram):
    """Kneser-Ney probability of the last byte of ``gram`` after the others, straight from the counts of the longest n-grams."""
    if not gram:
        return 1 / 256
    tails = {}
    for longest, times in counts.items():
        tails.setdefault(longest[-len(gram) :], {})[longest[-len(gram) - 1 :]] = times
    times = {tail: sum(found.values()) if len(gram) == quality.ORDER else len(found) for tail, found in tails.items()}
    same = [n for tail, n in times.items() if tail[:-1] == gram[:-1]]
    below = plain_probability(counts, discounts, gram[1:])
    if not same:
        return below
    off = discounts[len(gram) - 1]
    n = times.get(gram, 0)
    return (n - off[min(n, 3)] + sum(off[min(k, 3)] for k in same) * below) / sum(same)


def counted(texts):
    size = quality.ORDER
    return Counter(t[i : i + size] for t in map(str.encode, texts) for i in range(len(t) - size + 1))


def as_table(spark, counts):
    return spark.createDataFrame([(int.from_bytes(gram), n) for gram, n in counts.items()], "code long, n long")


def test_model_probabilities_sum_to_one(spark):
    counts = counted([prose(1, 300), prose(2, 300)])
    levels = [{r.code: r for r in level.collect()} for level in quality.fit(as_table(spark, counts))]
    rests = [{code >> 8: r.rest for code, r in level.items()} for level in levels]

    def probability(code, n):
        if n == 0:
            return 1 / 256
        code &= (1 << 8 * n) - 1
        if code in levels[n - 1]:
            return levels[n - 1][code].p
        return rests[n - 1].get(code >> 8, 1.0) * probability(code, n - 1)

    for context in (int.from_bytes(next(iter(counts))[:-1]), 12345):
        assert abs(sum(probability(context << 8 | last, quality.ORDER) for last in range(256)) - 1) < 1e-9


def test_perplexity_is_that_of_all_other_occurrences(spark):
    texts = ["Ab ab AB ab, été", "ab ab ab ét", "Zz ab", "ab ab ab ét", "abc", None]
    counts = counted({t for t in texts if t})
    levels = quality.fit(as_table(spark, counts))
    assert levels[-1].count() == len(counts)
    tables = [counts]
    for _ in range(quality.ORDER - 1):
        tables.insert(0, Counter(g[1:] for g in tables[0]))
    discounts = []
    for table in tables:
        of = [max(1, list(table.values()).count(k)) for k in (1, 2, 3, 4)]
        share = of[0] / (of[0] + 2 * of[1])
        discounts.append([0.0] + [min(max(k - (k + 1) * share * of[k] / of[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)])
    rows = quality.measure(spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, lang string"))
    found = {r.doc_id: r.log_perplexity for r in rows.collect()}
    assert found.keys() == set(range(6)) and found[4] is None and found[5] is None
    for i, text in enumerate(texts[:4]):
        grams = list(counted([text]).elements())
        expected = -sum(np.log2(plain_probability(+(counts - Counter([g])), discounts, g)) for g in grams) / len(grams)
        assert abs(found[i] - expected) < 1e-5


def test_groups_of_texts_do_not_change_the_perplexity(spark, documents):
    found = [
        sorted((r.doc_id, r.n_words, round(r.log_perplexity or 0, 6)) for r in quality.measure(documents, size).collect())
        for size in (quality.GROUP_BYTES, 20_000)
    ]
    assert found[0] == found[1] and len(found[0]) == documents.count()


def test_noise_is_rejected_and_prose_is_kept(spark):
    draw = np.random.default_rng(3).integers(33, 123, (400, 5))
    noise = " ".join("".join(map(chr, word)) for word in draw)
    rows = [(i, prose(i, 200), "a") for i in range(60)] + [(60, noise, "a"), (61, "word " * 80, "a"), (62, None, "a")]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in judged if not r.kept} == {60, 61, 62}
    assert {r.doc_id for r in judged if r.base_failed} == {61, 62}


def test_copies_of_one_text_do_not_reject_the_others(spark):
    rows = [(i, prose(i, 200), "a") for i in range(40)] + [(i, prose(0, 200), "a") for i in range(40, 200)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(judged) == 200 and all(r.kept for r in judged)


def test_quality_of_odd_rows(documents, no_documents):
    assert quality.judge(documents).count() == documents.count()
    good = quality.good_documents(documents)
    assert good.columns == documents.columns and 0 < good.count() < documents.count()
    assert quality.judge(no_documents).collect() == []


def test_automaton_holds_exactly_the_substrings():
    symbols = [1, 2, 1, 1, 2, 3, 1, 2]
    moves = language.suffix_automaton(symbols)
    parts = {tuple(symbols[i:j]) for i in range(8) for j in range(i + 1, 9)}

    def accepted(word):
        state = 0
        for s in word:
            if s not in moves[state]:
                return False
            state = moves[state][s]
        return True

    words = [(a, b, c)[:n] for a in (1, 2, 3) for b in (1, 2, 3) for c in (1, 2, 3) for n in (1, 2, 3)]
    assert all(accepted(w) == (w in parts) for w in words) and accepted(symbols)


def test_phrases_are_the_longest_matches():
    import pyarrow as pa

    sample, text = b"the cat sat on the mat", "the mat on cats"
    counter = language.PhraseCounter({"a": sample})
    phrases, at, plain = 0, 0, text.encode()
    while at < len(plain):
        end = at + 1
        while end < len(plain) and plain[at : end + 1] in sample:
            end += 1
        phrases, at = phrases + 1, end
    assert counter.costs(pa.array([text]))[0, 0] == pytest.approx(phrases * np.log2(len(sample) * 64))


def test_languages_are_told_apart_on_unseen_documents(spark, sf_small):
    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = language.identify_languages_job(spark, sf_small).join(documents.select("doc_id", "lang"), "doc_id").collect()
    unseen = [r for r in rows if r.held_out]
    assert len(unseen) > 20 and sum(r.lang == r.lang_pred for r in unseen) >= 0.95 * len(unseen)


def test_a_language_of_long_texts_alone_is_learned(spark):
    short, long = "the cat sat on the mat and ", "der hund lag unter dem tisch "
    rows = [(i, short * 5, "en") for i in range(5)] + [(i, long * 1000, "de") for i in range(5, 8)]
    counter = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unseen = spark.createDataFrame([(1, "unter dem tisch lag der hund"), (2, "on the mat sat the cat")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(unseen, counter).collect()} == {1: "de", 2: "en"}


def test_many_labels_share_one_bound(spark):
    # Made-up texts: two languages, and hundreds of labels that are each given to one text.
    english, german = "the cat sat on the mat and looked at the door ", "der hund lag unter dem tisch und schlief lange "
    rows = [(None, f"{i} {english}" * 9, "en") for i in range(60)] + [(i, f"{i} {german}" * 9, "de") for i in range(60)]
    rows += [(7, "qx" * (i + 1), f"label {i}") for i in range(500)]
    counter = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(counter.languages) == 502 and counter.table.nbytes <= 520 * language.TOTAL_BYTES
    assert counter.table.min() >= 0
    unseen = spark.createDataFrame([(1, "unter dem tisch lag der hund"), (2, "on the mat sat the cat")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(unseen, counter).collect()} == {1: "de", 2: "en"}


def test_language_of_odd_rows(documents, no_documents):
    found = {r.doc_id: r for r in language.identify(documents, language.learn(documents)).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {44, 45, 46, 50}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.identify(documents, language.learn(no_documents)).collect()} == {"und"}


def test_digest_of_spans_is_stable(spark, sf_small):
    rows = pii.find_personal_data_job(spark, sf_small).collect()
    text = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for r in rows:
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in _expected(text[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_masks_of_many_spans(spark):
    # Made-up personal data, more of it than is masked in one group; a card number lies inside a phone number.
    parts = ["a@b.cc", "10.1.2.3", "+4111 1111 1111 1111", "é🙂 12345", "her SSN is 078-05-1120,"]
    text = " x ".join(parts[i % 5] for i in range(3 * pii.GROUP)) + " end"
    frame = spark.createDataFrame([(1, text), (2, "secret " + "0a" * 100), (3, "plain")], "doc_id long, text string")
    spans = {r.doc_id: sorted((s.start, -s.end, s.kind) for s in r.spans) for r in pii.find_personal_data(frame).collect()}
    assert len(spans[1]) > 2 * pii.GROUP and len(spans[2]) == 1
    for r in pii.mask_personal_data(frame).collect():
        source, at, expected = {1: text, 2: "secret " + "0a" * 100, 3: "plain"}[r.doc_id], 0, ""
        for start, end, kind in spans[r.doc_id]:
            expected += f"{source[at:start]}<{kind}>" if start >= at else ""
            at = max(at, -end)
        assert r.text == expected + source[at:]
