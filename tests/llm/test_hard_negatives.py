"""Hard negatives from cover trees against a full sort of all scores."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotmarket.llm import hard_negatives


def _plain(valid, least=80, k=5):
    out = []
    for anchor in (i for i in valid if i % 10 == 0):
        own, vector = valid[anchor]
        scored = sorted((-int(vector @ v), i, label) for i, (label, v) in valid.items() if i != anchor)
        for down, positive, _ in [x for x in scored if x[2] == own][:k]:
            fit = [x for x in scored if x[2] != own and least * -down <= 100 * -x[0] <= 100 * -down][:k]
            out += [(anchor, positive, rank, i, -down, -score) for rank, (score, i, _) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("per_tree,per_block,least_rows", [(4096, 2048, 64), (50, 7, 64), (50, 7, 2)])
def test_negatives_equal_full_sort(spark, monkeypatch, per_tree, per_block, least_rows):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", least_rows)
    monkeypatch.setattr(hard_negatives, "VECTORS_PER_TREE", per_tree)
    monkeypatch.setattr(hard_negatives, "QUERIES_PER_BLOCK", per_block)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(4, 6))
    rows = [(i, i % 4, (centres[i % 4] * rng.choice([0, 0.5, 1]) + rng.normal(size=6) * 0.5).tolist()) for i in range(300)]
    # Repeated vectors make ties; two labels have a single row, and some vectors are all zero.
    rows += [(300 + i, i % 4, rows[10][2]) for i in range(20)] + [(320, 8, rows[3][2]), (330, 9, [0.0] * 6), (331, 9, [0.0] * 6), (332, 1, [0.0] * 6)]
    odd = [(340, None, [1.0] * 6), (350, 1, None), (360, 1, [None] + [1.0] * 5), (370, 1, [math.nan] * 6), (380, 1, [-math.inf] * 6), (None, 1, [1.0] * 6), rows[0]]
    table = spark.createDataFrame([(*r, "k", 1) for r in rows + odd], "vec_id long, label int, embedding array<double>, key string, query int")
    want = _plain({i: (label, np.floor(256 * np.array(v)).astype(np.int64)) for i, label, v in rows})
    found = hard_negatives.mine(table, F.col("key") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert len(want) > 100
    assert hard_negatives.mine(table.limit(0), F.col("key") % 10 == 0).count() == 0


def test_copies_of_queries_are_never_gathered_on_the_driver(spark):
    table = spark.range(40).selectExpr("id AS vec_id", "id % 2 AS label", "array(1D, id / 7D) AS embedding")
    plan = hard_negatives.mine(table, F.col("key") % 10 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [row" in plan
