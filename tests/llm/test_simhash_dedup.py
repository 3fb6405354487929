import random
import re

import numpy as np
from xxhash import xxh64_intdigest

from parcelflow.llm.components import linked_to_smallest, smallest_reachable
from parcelflow.llm.simhash_dedup import near_duplicates, near_links


def fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lower)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def reach(nodes, linked):
    """Smallest node that each node reaches, by repeated merging."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            if (low[a], low[b]) != (m, m):
                low[a] = low[b] = m
                changed = True
    return low


def near(prints):
    items = sorted(prints.items())
    return [(a, b) for i, (a, x) in enumerate(items) for b, y in items[:i] if (x ^ y).bit_count() <= 3]


def test_documents_match_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["Éa", "the", "OF", "x,"] + [f"w{k}" for k in range(300)]
    base = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 40, 400]))] for _ in range(15)]
    rows = []
    for i in range(150):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i + 10, rng.choice([" ", "\n "]).join(words)))
    rows += [(3, None), (4, ""), (5, " \t"), (6, "one"), (7, "One two"), (7, "One two")]
    prints = {i: fingerprint(t) for i, t in rows}
    low = reach(prints, near(prints))
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, fingerprint int")
    got = near_duplicates(df.repartition(4)).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted(
        (i, f"{prints[i]:016x}", low[i]) for i, _ in rows)
    assert len(set(low.values())) < len(low) - 30


def test_every_pair_within_three_bits_is_found(spark, monkeypatch):
    monkeypatch.setattr("parcelflow.llm.simhash_dedup.HOMES_PER_TASK", 8)
    rng = random.Random(4)
    prints, node = {}, 0
    for _ in range(60):
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            y = x
            for b in rng.sample(range(64), rng.randint(0, 5)):
                y ^= 1 << b
            if y not in prints.values():
                prints[node] = y
                node += 1
    rows = [(int(np.uint64(x).view(np.int64)), n) for n, x in prints.items()]
    links = near_links(spark.createDataFrame(rows, "fingerprint long, node long")).collect()
    assert reach(prints, [(r.a, r.b) for r in links]) == reach(prints, near(prints))


def test_components_of_paths_and_trees(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(10**6), 400)
    pairs = list(zip(nodes[:150], nodes[1:150])) + [(nodes[200], n) for n in nodes[201:260]]
    pairs += [(rng.choice(nodes[300:]), rng.choice(nodes[300:])) for _ in range(50)]
    low = reach(nodes, pairs)
    want = {n: m for n, m in low.items() if n != m}
    got = smallest_reachable(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == want and len(got) == len(want)
    a, b = linked_to_smallest(*(np.array(x) for x in zip(*pairs)))
    assert dict(zip(a.tolist(), b.tolist())) == want


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
