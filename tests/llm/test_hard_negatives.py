"""Hard negatives equal those of an exhaustive search."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pushyield.llm import hard_negatives as mining


def _exhaustive(rows, every, k=5):
    sound = [(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = defaultdict(list)
    for anchor, vector, label in sound:
        if anchor % every:
            continue
        others = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in sound if i != anchor)
        for score, positive, _ in [x for x in others if x[2] == label][:k]:
            fitting = [(i, -s) for s, i, other in others if other != label and 80 * -score <= 100 * -s <= 100 * -score]
            result[anchor, positive] = [(rank, i, -score, s) for rank, (i, s) in enumerate(fitting[:k], 1)]
    return {pair: found for pair, found in result.items() if found}


def _mined(table, every, **options):
    result = defaultdict(list)
    for r in mining.hard_negatives(table, F.col("vec_id") % every == 0, **options).orderBy("anchor_id", "positive_id", "rank").collect():
        result[r["anchor_id"], r["positive_id"]].append((r["rank"], r["negative_id"], r["positive_score"], r["negative_score"]))
    return dict(result)


def _rows(count=600, spread=0.4):
    """Clustered vectors with mixed labels, ties and repeats, and rows that take no part."""
    random = np.random.default_rng(7)
    centres = random.normal(size=(8, 12)) / 3
    rows = [(i, (centres[i % 8] + random.normal(size=12) * spread / 3).astype(np.float32).tolist(), int(i % 8 if random.random() < 0.7 else random.integers(4))) for i in range(count)]
    rows += [(count + i, rows[i % 3][1], i % 4) for i in range(60)]
    return rows + [(5000, None, 1), (5010, [math.nan] * 12, 1), (5020, [None] * 12, 1), (5030, rows[0][1], None), (5040, [], 1), (5050, [0.0] * 12, 2), (5060, [0.5] * 3, 0)]


@pytest.mark.parametrize("spread", [0.05, 0.4])
def test_equal_to_an_exhaustive_search(spark, monkeypatch, spread):
    for name, value in {"MEMBERS": 16, "BLOCK_COMPONENTS": 2400, "STEP": 32}.items():
        monkeypatch.setattr(mining, name, value)
    rows = _rows(spread=spread)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("score", F.lit("x"))
    wanted = _exhaustive(rows, 10)
    assert len(wanted) > 50 and _mined(table, 10) == wanted


def test_a_walk_ends_when_nothing_better_can_follow(monkeypatch):
    """Clustered candidates are left unread once the list's bound is below what was found."""
    import pyarrow as pa
    random, read = np.random.default_rng(1), []
    near, far = (np.round(256 * (np.eye(16)[axis] + random.normal(size=(2000, 16)) * 0.02)).astype(int) for axis in (0, 1))
    monkeypatch.setattr(mining, "_best", lambda *kept, best=mining._best: read.append(1) or best(*kept))
    rows = [(-i - 1, v, True) for i, v in enumerate(near[:5])] + [(i, v, False) for i, v in enumerate([*near[5:], *far])]
    table = pa.table({"vec_id": [i for i, _, _ in rows], "terms": [v.tolist() for _, v, _ in rows], "label": [1] * len(rows),
                      "limits": pa.nulls(len(rows), pa.list_(pa.int64())), "member": [m for _, _, m in rows]})
    found = mining._block_best(table, 5, 80, 100)
    assert len(found) == 25 and len(read) < len(rows) / mining.STEP - 1


def test_large_components_and_empty_tables(spark):
    rows = [(i, [float(2 ** 21 + i), float(i % 7)], i % 2) for i in range(40)]
    schema = "vec_id long, embedding array<double>, label string"
    table = spark.createDataFrame([(i, v, str(label)) for i, v, label in rows], schema)
    assert _mined(table, 4) == _exhaustive(rows, 4)
    assert _mined(table.limit(0), 4) == {} == _mined(table.where("vec_id % 4 > 0"), 4)
