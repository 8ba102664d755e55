import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from socialpulse.llm import hard_negatives
from socialpulse.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score long"


def brute_force(rows, anchors, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * x) for x in np.float32(v).tolist()], label) for i, v, label, _ in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, anchor, label in usable:
        if i not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor, v)), j, own) for j, v, own in usable if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            found |= {(i, positive, r + 1, j, -p, -n) for r, (n, j, _) in enumerate(fits[:negatives])}
    return found


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    lengths = rng.lognormal(sigma=1, size=400)
    rows = [(i, (lengths[i] * (centres[i % 6] + spread * rng.normal(size=8))).tolist(), int(rng.integers(3)), 0)
            for i in range(400)]
    rows += [(400 + i, rows[20][1], i % 3, 0) for i in range(20)]  # copies
    rows += [(500, None, 1, 0), (501, [1.0, None], 1, 0), (502, [float("nan")], 1, 0), (503, [float("inf")], 1, 0),
             (504, [1.0], None, 0), (510, [], 1, 0), (511, [0.5, -0.5], 1, 0), (520, [0.0] * 8, 2, 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    wanted = brute_force(rows, {r[0] for r in rows if r[0] % 10 == 0})
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted


def test_vast_components_keep_their_order(spark):
    """Scores beyond 64 bits are cut to the largest number, which ties them by id."""
    rows = [(0, [3e38, 1.0], 0, 0), (1, [1.0, 0.0], 0, 0), (2, [3e38, 0.0], 0, 0), (3, [0.0, 2.0], 1, 0)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert found.count() == 0


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
