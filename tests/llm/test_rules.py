"""Document statistics equal plain counting; trees learn, and keep to their directions."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pushyield.llm import queries, rules


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@settings(max_examples=300)
@given(st.lists(st.text("ab é#\n\t\x85", max_size=40), max_size=4))
def test_counts_equal_plain_counting(texts):
    data = [t.encode() for t in texts]
    counts, statistics = rules.document_statistics(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
    assert [tuple(c) for c in counts] == [_plain(t) for t in texts] and np.isfinite(statistics).all()


def test_every_document_and_held_out_labels(spark, folder):
    docs, labels = queries.table(spark, folder, "documents"), queries.table(spark, folder, "labels")
    result = {r["doc_id"]: r for r in queries.document_rules(spark, folder).collect()}
    for r in docs.collect():
        got = result[r["doc_id"]]
        n, *_, repeated = counts = _plain(r["text"])
        assert tuple(got[c] for c in rules.COUNTS) == counts and got["base_failed"] == (n < 50 or 100 * repeated > 50 * n)
        assert not (got["kept"] and got["base_failed"])
    truth = [(r["quality"], result[r["doc_id"]]) for r in labels.where("quality is not null and crc32(cast(doc_id as string)) % 5 = 0").collect()]
    good, poor = ([got for label, got in truth if label == wanted and not got["base_failed"]] for wanted in (1, 0))
    assert np.mean([got["kept"] for got in good]) > 0.97 and (len(poor) < 5 or np.mean([got["kept"] for got in poor]) < 0.4)


def test_more_of_a_bad_thing_never_helps():
    random = np.random.default_rng(2)
    rows = random.random((3000, 3))
    labels = ((rows[:, 0] + np.sin(9 * rows[:, 1]) / 3 + random.normal(size=3000) * 0.3) < 0.6).astype(float)
    trees = rules.fit_trees(rows, labels, [-1, 0, 1])
    assert np.mean((trees.score(rows) > 0.5) == labels) > 0.8
    for column, sign in ((0, -1), (2, 1)):
        line = np.repeat(rows[:200], 50, axis=0)
        line[:, column] = np.tile(np.linspace(-0.1, 1.1, 50), 200)
        assert (sign * np.diff(trees.score(line).reshape(200, 50), axis=1) >= -1e-12).all()


def test_odd_texts_and_missing_labels(spark, texts):
    docs, labels = texts(None, "", "  \n", "x" * 300_000, "word " * 50_000, *["fine words in a row " + " ".join(map(str, range(60)))] * 2), spark.createDataFrame([], "doc_id long, quality int")
    rows = rules.apply_rules(docs, rules.fit_rules(docs, labels), keep=docs.columns).orderBy("doc_id").collect()
    assert [r["kept"] for r in rows] == [False] * 5 + [True] * 2 and rows[4]["n_repeat_words"] == 50_000
    assert rules.apply_rules(docs.limit(0), rules.fit_rules(docs.limit(0), labels)).count() == 0
