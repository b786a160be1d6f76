"""Personal data spans follow their patterns; mixes meet their targets."""

import re
import time
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pushyield.llm import mixing, private_data, queries


def _plain_spans(text):
    def luhn(digits):
        return sum(n if k % 2 == 0 else 2 * n - 9 * (n > 4) for k, n in enumerate(map(int, reversed(digits)))) % 10 == 0

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    tests = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(k, *m.span()) for k, (pattern, test) in enumerate(tests) for m in re.finditer(pattern, text) if test(m)]


@settings(max_examples=400)
@given(st.text("ab1@..-+ 0259()", max_size=60))
def test_spans_equal_plain_patterns(text):
    assert private_data.pattern_spans(text) == _plain_spans(text)


def test_counts_and_digest_follow_from_the_plain_patterns(spark, folder):
    docs = queries.table(spark, folder, "documents")
    got = {r["doc_id"]: r for r in queries.document_private_data(spark, folder).collect()}
    for r in docs.collect():
        spans, found = _plain_spans(r["text"] or ""), got[r["doc_id"]]
        assert [found[f"n_{kind}"] for kind in private_data.KINDS[:4]] == [sum(s[0] == k for s in spans) for k in range(4)]
        joined = ",".join(f"{private_data.KINDS[k]}:{a}:{b}" for k, a, b in spans)
        assert found["base_sha256"] == sha256(joined.encode()).hexdigest() and found["spans"].startswith(joined)


def test_very_many_spans_take_linear_time():
    # addresses and passwords are made up for the test
    text = " ".join(f"a{i}@example.org password: secret{i}" for i in range(100_000))
    started = time.perf_counter()
    base = private_data.pattern_spans(text)
    assert len(base) == len(private_data.candidates(text, base)) == 100_000
    assert time.perf_counter() - started < 20


@pytest.mark.parametrize("number", ["(212) 555-0147", "212-555-0147", "030 1234567", "(089) 12345678", "0221/555123", "01 23 45 67 89", "04.56.78.90.12"])
def test_national_phone_numbers_are_candidates(number):
    # numbers are made up for the test
    for text in (number, f"call {number} or write"):
        assert [text[a:b] for (_, a, b), _ in private_data.candidates(text, [])] == [number]
    assert not private_data.candidates("on 01-02-2024, 0.12345 of 0123456789012 or 10 20 30 40 50", [])


def test_secrets_are_found_and_everything_is_masked(texts):
    # credentials, numbers and addresses below are made up for the test
    secret = "9f3c" * 10
    rows = [f'say token = "{secret}" and mail a.b@example.org now, {i}' for i in range(30)] + [None, "", "ratio = 0.5: nothing-personal", "4111 1111 1111 1111 é 10.0.0.1"]
    docs = texts(*rows)
    accepted = private_data.fit_span_classifier(docs)
    found = {r["doc_id"]: r for r in private_data.find_private_data(docs, accepted).collect()}
    assert found[0]["spans"] == "email:64:79,secret:13:53" and found[0]["n_email"] == 1
    assert [found[i]["spans"] for i in (30, 31, 32)] == ["", "", ""]
    assert found[33]["spans"] == "ip:22:30,card:0:19"
    masked = {r["doc_id"]: r["text"] for r in private_data.mask_private_data(docs, accepted).collect()}
    assert masked[0] == 'say token = "[SECRET]" and mail [EMAIL] now, 0' and masked[30] is None and masked[33] == "[CARD] é [IP]"
    assert private_data.fit_span_classifier(docs.limit(0)) == frozenset()


def test_secrets_of_any_length_are_found(texts):
    # the credentials below are made up for the test
    values = ["9f3c" * 64, "hunter2", "p4ss!w@rd"]
    docs = texts(*[f'password: {v}, {i}' for i in range(20) for v in values], '{"passwd": "abc123"}', "ratio: 0.5, note: short1")
    masked = [r["text"] for r in private_data.mask_private_data(docs, private_data.fit_span_classifier(docs)).orderBy("doc_id").collect()]
    assert masked == [f"password: [SECRET], {i}" for i in range(20) for _ in values] + ['{"passwd": "[SECRET]"}', "ratio: 0.5, note: short1"]


def test_mix_meets_targets_and_repeats_itself(spark):
    sources = ["a"] * 900 + ["b"] * 200 + ["c"] * 200 + [None] * 100 + ["empty"] * 3
    rows = [(i, None if s == "empty" else "w " * (i % 37), s) for i, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    result, again = (mixing.mix_sources(docs).orderBy("doc_id").collect() for _ in range(2))
    assert result == again and [r["size"] for r in result] == [0 if s == "empty" else i % 37 for i, s in enumerate(sources)]
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for source, row in zip(sources, result):
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        taken[source] += row["taken"]
        size[source] += row["size"]
        target[source] = row["target"]
    assert all(abs(taken[s] - target[s]) <= max(1, 0.001 * target[s]) and target[s] <= 2 * size[s] for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_documents_are_drawn_by_their_own_chances(spark):
    """Over many sources with equal documents, each length is taken about as often as expected."""
    sizes, sources = [1, 2, 5, 9, 17, 33, 40, 70] * 60, 40
    rows = [(s * len(sizes) + i, "w " * n, f"s{s}") for s in range(sources) for i, n in enumerate(sizes)]
    result = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1,), share=0.5)
    got = {r["size"]: r["copies"] for r in result.groupBy("size").agg({"copies": "avg"}).withColumnRenamed("avg(copies)", "copies").collect()}
    words = defaultdict(int)
    for n in sizes:
        words[n.bit_length() - 1] += n
    expected = mixing.expected_copies(words, 0.5 * sum(sizes), 2)
    assert expected[0] > 1 > expected[1] > expected[6] and abs(sum(expected[k] * n for k, n in words.items()) - 0.5 * sum(sizes)) < 1e-9
    off = {n: copies - expected[n.bit_length() - 1] for n, copies in got.items()}
    # the last words of a target are filled up with short texts
    assert max(map(abs, off.values())) < 0.06 and max(abs(x) for n, x in off.items() if n > 2) < 0.02, off


def test_a_very_long_text_does_not_keep_a_source_from_its_target(spark):
    rows = [(1001 * s + i, "w " * (3 if i else 1000), f"s{s}") for s in range(24) for i in range(1001)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix_sources(docs, weights=(1,), share=0.5).join(docs, "doc_id").groupBy("source", "target").agg({"taken": "sum"}).collect()
    assert len(taken) == 24 and all(0 <= target - words < 3 for _, target, words in taken)
