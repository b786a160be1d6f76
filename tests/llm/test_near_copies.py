"""Near copies of texts and vectors, and exact search, equal brute force."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pushyield.llm import near_copies, queries, top_k, vectors
from pushyield.llm.components import connected_components


def _classes(ids, links):
    parent = {i: i for i in ids}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {i: top(i) for i in ids}


def _text_classes(rows, words):
    sets, owners, links = {}, defaultdict(list), []
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(words, len(found))
        sets[i] = {tuple(found[k:k + n]) for k in range(len(found) - n + 1)} if found else set()
        shared = Counter(other for s in sets[i] for other in owners[s])
        links += [(i, j) for j, n in shared.items() if 100 * n >= 80 * (len(sets[i]) + len(sets[j]) - n)]
        for s in sets[i]:
            owners[s].append(i)
    classes = _classes(sets, links)
    return {i: (len(sets[i]), classes[i], classes[i] == i) for i in sets}


@pytest.mark.parametrize("words", [2, 5])
def test_text_classes_equal_brute_force(spark, folder, words):
    docs = queries.table(spark, folder, "documents")
    got = {r[0]: tuple(r)[1:] for r in near_copies.near_copies(docs, words).collect()}
    assert got == _text_classes([(r["doc_id"], r["text"]) for r in docs.collect()], words)


def test_a_group_larger_than_a_block_is_compared_in_full(spark, texts, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 10)
    base = [f"w{i}" for i in range(60)]
    rows = [" ".join(base[:k % 50] + [f"x{k}"] + base[k % 50 + 1:]) for k in range(90)] + [None, "", " ", "One", "one"]
    docs = texts(*rows)
    got = {r[0]: tuple(r)[1:] for r in near_copies.near_copies(docs, 2).collect()}
    assert got == _text_classes(list(enumerate(rows)), 2)
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_blocks_are_bounded_by_the_length_of_texts(spark, texts, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 150)
    sizes, compared = near_copies._stars, spark.sparkContext.accumulator(0)
    monkeypatch.setattr(near_copies, "_stars", lambda ids, sets, percent: compared.add(len(ids)) or sizes(ids, sets, percent))
    base = [f"w{i}" for i in range(60)]
    rows = [" ".join(base[:k] + [f"x{k}"] + base[k + 1:]) for k in range(12)]
    got = {r[0]: tuple(r)[1:] for r in near_copies.near_copies(texts(*rows), 2).collect()}
    assert got == _text_classes(list(enumerate(rows)), 2)
    assert compared.value > len(rows)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (3, 2), (3, 2)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: c for i, c in _classes({x for p in links for x in p}, links).items() if i != 5}


def _vectors(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 16))
    rows = [(int(i), [float(x) for x in centres[i % 12] + random.normal(size=16) * 0.25]) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(30)] + [(400, None), (401, []), (402, [0.0] * 16), (403, [math.nan] * 16), (404, [None] * 16), (450, [1.0, 2.0])]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 40)
    rows, table = _vectors(spark)
    got = {r["vec_id"]: r for r in vectors.near_vectors(table, cell_vectors=40).collect()}
    ids, data = [i for i, _ in rows[:330]], np.array([v for _, v in rows[:330]], np.float32).astype(float)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    near = data @ data.T >= 0.9
    np.fill_diagonal(near, False)
    classes = _classes(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    found, wanted = sum(got[i]["n_links"] for i in ids), near.sum()
    assert 0.99 * wanted <= found <= wanted
    assert sum(got[i]["component_id"] != classes[i] for i in ids) <= 3
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, _ in rows[330:])
    assert vectors.near_vectors(table.limit(0)).count() == 0


def test_vectors_of_each_length_are_compared(spark):
    random = np.random.default_rng(4)
    rows = [v + random.normal(size=n) * 0.1 for n, size in ((16, 60), (5, 40), (3, 6)) for v in random.normal(size=(3, n)) for _ in range(size // 3)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    near = [(i, j) for i, a in enumerate(rows) for j, b in enumerate(rows) if i != j and len(a) == len(b) and a @ b >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b)]
    counts, classes = Counter(i for i, _ in near), _classes(range(len(rows)), near)
    for cell_vectors in (10, 4000):
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(table, cell_vectors=cell_vectors).collect()}
        assert got == {i: (counts[i], classes[i]) for i in range(len(rows))} and counts[70] > 0


def test_links_across_many_cells_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TRAINING_PER_CELL", 1)
    random = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    ends = unit(random.normal(size=(1000, 64)))
    aside = random.normal(size=ends.shape)
    aside = unit(aside - (aside * ends).sum(axis=1, keepdims=True) * ends)
    data = np.concatenate([ends, 0.91 * ends + math.sqrt(1 - 0.91 ** 2) * aside]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    near = unit(data.astype(float)) @ unit(data.astype(float)).T >= 0.9
    np.fill_diagonal(near, False)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(table, cell_vectors=10).collect()}
    classes = _classes(range(len(data)), zip(*np.nonzero(near)))
    assert near.sum() >= 2000 and got == {i: (near[i].sum(), classes[i]) for i in range(len(data))}


def test_best_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "CANDIDATE_ROWS", 64)
    rows, table = _vectors(spark)
    sound = [(i, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, v in rows
             if v and all(x is not None and math.isfinite(x) for x in v)]
    got = defaultdict(list)
    for r in top_k.best_matches(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    for i, query in sound:
        if i % 50 == 0:
            scores = sorted((-int(sum(a * b for a, b in zip(query, v))), j) for j, v in sound if j != i)[:5]
            assert got.pop(i) == [(n, j, -s) for n, (s, j) in enumerate(scores, 1)]
    assert not got
    assert top_k.best_matches(table.limit(0), F.lit(True)).count() == 0
