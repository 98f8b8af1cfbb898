"""Merkle manifests against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from spotmarket.llm import merkle

SCHEMA = "doc_id long, source string, text string, tree string, place int, block int"


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(values):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _root_and_paths(leaves, fanout=16):
    """The root over the leaves, and each leaf's (before, after) digests on the way there."""
    level, paths, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            start = i - i % fanout
            path.append(("".join(level[start:i]), "".join(level[i + 1 : start + fanout])))
        level = [_hash("".join(level[i : i + fanout])) for i in range(0, len(level), fanout)]
        at = [i // fanout for i in at]
    return level[0], paths


def _plain(rows):
    groups = {}
    for doc_id, source, text in rows:
        groups.setdefault(source, []).append((doc_id, _leaf([doc_id, source, text])))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_root_and_paths([leaf for _, leaf in sorted(groups[s])]) for s in order]
    root, upper = _root_and_paths([subroot for subroot, _ in trees])
    out = {}
    for source, (subroot, paths), above in zip(order, trees, upper, strict=True):
        for (doc_id, leaf), path in zip(sorted(groups[source]), paths, strict=True):
            out[doc_id] = (leaf, subroot, root, _hash("".join(b + a for b, a in path + above)))
    return out


# Trees of one node, of one short run, and of over 16 partitions, whose last run is short; over 16 sources.
LARGE = {"hot": 16 * merkle.PER_PARTITION + 4500, "mid": merkle.PER_PARTITION + 1, "é": 28}
SMALL = {None: 7, "": 1, "z": 2, "one": 1, "B": 17, "-": 4}


@pytest.mark.parametrize("sizes", [SMALL, {**LARGE, **SMALL, **{f"s{i}": 1 + i for i in range(12)}}], ids=["small", "large"])
def test_manifest_equals_plain_tree(spark, sizes):
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((n * 7 % 100_003, source, None if n % 11 == 0 else f"Text ß {n}" * (n % 3)))
            n += 1
    table = spark.createDataFrame([(*r, "t", 1, 2) for r in rows], SCHEMA)
    altered = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    found = merkle.manifest(table, ["doc_id", "source", "text"], {"text": altered}, with_paths=True).collect()
    want, texts = _plain(rows), {r[0]: r[2] for r in rows}
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == want[r.doc_id]
        changed = r.doc_id % 5 == 0 and bool(texts[r.doc_id])
        assert r.verified == (not changed) == (r.folded_root == r.root)
        assert merkle.fold(r.leaf, r.path) == r.root


def test_odd_tables_have_results(spark):
    rows = [(None, None, None), (None, None, None), (5, "a", "x"), (5, "a", "x"), (5, "a", "y")]
    table = spark.createDataFrame([(*r, "t", 1, 2) for r in rows], SCHEMA)
    found = merkle.manifest(table, ["doc_id", "source", "text"]).collect()
    assert len(found) == 5 and all(r.verified for r in found)
    alone = merkle.manifest(table.filter("text = 'y'"), ["doc_id", "source", "text"]).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == _hash("")
    assert merkle.manifest(table.limit(0), ["text"]).count() == 0
