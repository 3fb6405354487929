import os
import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from parcelflow.llm import manifest, queries


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root over some leaves, and for each leaf its siblings level by level."""
    siblings, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, place in enumerate(at):
            run = place // 16 * 16
            siblings[k].append((nodes[run:place], nodes[place + 1:run + 16]))
            at[k] = place // 16
        nodes = [digest("".join(nodes[k:k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], siblings


def plain_proofs(groups):
    """For each source and leaf: subroot, root and the digest of all siblings."""
    trees = {source: plain_tree(leaves) for source, leaves in groups.items()}
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, above = plain_tree([trees[s][0] for s in order])
    flat = lambda steps: "".join("".join(a + b) for a, b in steps)
    return {(s, leaf): (trees[s][0], root, digest(flat(own) + flat(above[k])))
            for k, s in enumerate(order) for leaf, own in zip(groups[s], trees[s][1])}


@pytest.mark.parametrize("own_levels", [1, 3])
def test_proofs_of_trees_of_many_sizes(spark, monkeypatch, own_levels):
    monkeypatch.setattr(manifest, "OWN_LEVELS", own_levels)
    monkeypatch.setattr(manifest, "BLOCK", 16 ** own_levels)
    sizes = {None: 1, "": 16, "a": 17, "B": 257, "é": 273, "z": 4100 if own_levels == 1 else 4097} | {f"s{k}": 2 for k in range(20)}
    rows = [(k, source, digest(f"{source} {k}")) for source, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "doc_id long, tree string, leaf string")
    want = plain_proofs({s: [digest(f"{s} {k}") for k in range(n)] for s, n in sizes.items()})
    found = manifest.prove(leaves, ["doc_id"]).select("tree", "leaf", "subroot", "root", manifest.proof_hash(F.col("steps")).alias("proof"),
                                                      manifest.folded(F.col("leaf"), F.col("steps")).alias("folded")).collect()
    assert len(found) == len(rows) and all(r.folded == r.root for r in found)
    assert {(r.tree, r.leaf): (r.subroot, r.root, r.proof) for r in found} == want


def test_one_leaf_and_none(spark):
    leaves = spark.createDataFrame([(None, "x", digest("x"))], "doc_id long, tree string, leaf string")
    only = manifest.prove(leaves, ["doc_id"]).first()
    assert only.subroot == only.root == digest("x") and only.steps == []
    assert manifest.prove(leaves.limit(0), ["doc_id"]).collect() == []


def test_documents_against_a_plain_version(spark, data_root):
    source = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    leaf = lambda values: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    leaves = {r.doc_id: leaf(r) for r in docs}
    groups = {}
    for r in sorted(docs, key=lambda r: r.doc_id):
        groups.setdefault(r.source, []).append(leaves[r.doc_id])
    want, found = plain_proofs(groups), {r.doc_id: r for r in queries.document_proofs(spark, source).collect()}
    assert found.keys() == leaves.keys()
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    for r in docs:
        got = found[r.doc_id]
        assert (got.leaf, got.subroot, got.root, got.proof_sha256) == (leaves[r.doc_id], *want[r.source, leaves[r.doc_id]])
        changed = zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and r.text is not None and r.text.translate(lower) != r.text
        assert got.verified == (not changed) == (got.folded_root == got.root)
