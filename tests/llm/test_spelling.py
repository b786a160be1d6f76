"""Spelling variants equal those that plain edits of every word find."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pushyield.llm import queries, spelling


def _plain(texts, times=5):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    shared = {}
    for w in counts:  # words one edit apart share what is left after at most one deletion
        for part in {w, *(w[:i] + w[i + 1:] for i in range(len(w)))}:
            shared.setdefault(part, set()).add(w)

    def apart(a, b):
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a != b and (a[i + 1:] == b[i + 1:] or a[i + 1:] == b[i:] or a[i:] == b[i + 1:])

    near = {w: {x for i in range(len(w) + 1) for x in shared.get(w[:i] + w[i + 1:], ()) if apart(w, x)} for w in counts}
    form = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: f for w, f in form.items() if counts[f] >= times * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def _found(docs, **options):
    return {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(docs, **options).collect()}


def test_chains_ties_and_odd_rows(spark, texts):
    words = {"kitten": 700, "kittens": 130, "kitteny": 25, "mitteny": 5, "settled": 30, "settles": 30, "settler": 6, "aloneé": 5, "ALONEÉs": 40, "longer" * 50: 5, "longer" * 50 + "x": 25, "rare": 90, "seldom": 4}
    rows = [f"{w}, " * (n // 2) for w, n in words.items()] + [" ".join([w] * (n - n // 2)) for w, n in words.items()] + [None, "", " 12 ", "kitten"]
    wanted = _plain(rows)
    assert wanted["mitteny"][1] == "kitten" and wanted["settler"][0] == "settled"
    assert _found(texts(*rows)) == wanted
    assert _found(texts("x").limit(0)) == {} == _found(texts(None, "", "short"))


def test_very_long_words(texts):
    long = "longer" * 20_000
    assert _found(texts(*[long] * 5, *[long + "x"] * 25)) == {long: (long + "x", long + "x", 5, 1, 25), long + "x": (None, long + "x", 25, 1, None)}


def test_whole_documents(spark, folder):
    docs = queries.table(spark, folder, "documents")
    wanted = _plain([r["text"] for r in docs.select("text").collect()])
    assert len(wanted) > 100 and _found(docs) == wanted


@settings(max_examples=200)
@given(st.lists(st.text("abcmnoé", min_size=1, max_size=6), min_size=1, max_size=5))
def test_neighbours_are_all_shapes_one_edit_away(words):
    def shape(word):
        return tuple(ord(c) % spelling.SYMBOLS + 1 for c in word)

    def code(symbols):
        total = sum(s * pow(spelling._BASE, i, 2**64) for i, s in enumerate(symbols)) % 2**64
        return total - 2**64 if total >= 2**63 else total

    got = {(int(w), int(h)) for part in spelling.neighbour_hashes(pa.array(words)) for w, h in zip(*part)}
    wanted = set()
    for i, s in enumerate(map(shape, words)):
        every = range(1, spelling.SYMBOLS + 1)
        edits = [s] + [s[:k] + s[k + 1:] for k in range(len(s))] + [s[:k] + (x,) + s[k + 1:] for k in range(len(s)) for x in every]
        wanted |= {(i, code(e)) for e in edits + [s[:k] + (x,) + s[k:] for k in range(len(s) + 1) for x in every]}
    assert got == wanted
