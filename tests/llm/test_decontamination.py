import random
import re

import pytest

from parcelflow.llm.decontamination import benchmark_overlaps, without_overlaps


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def expected(docs, items, n):
    windows = {}
    for i, t in items:
        w = words(t)
        m = min(n, len(w))
        for k in range(len(w) - m + 1) if w else []:
            windows.setdefault(tuple(w[k:k + m]), set()).add(i)
    out = []
    for i, t in docs:
        w, hit, found = words(t), set(), set()
        for m in {len(x) for x in windows}:
            for k in range(len(w) - m + 1):
                if tuple(w[k:k + m]) in windows:
                    hit |= set(range(k, k + m))
                    found |= windows[tuple(w[k:k + m])]
        out.append((i, len(w), sorted(hit), sorted(x for x in found if x is not None)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1 << 20, 600])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("parcelflow.llm.decontamination.BLOCK_BYTES", block)
    rng = random.Random(block)
    vocabulary = ["Été", "THE", "of", "b2", "über"] + [f"w{k}" for k in range(8)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    items = [(k, text(rng.choice([2, 5, 9, 10, 11, 30]))) for k in range(25)] + [(90, None), (91, "?!"), (None, text(15))]
    items += [items[5], (92, items[6][1])]
    full = [i for i in items if i[1]]
    docs = [(k, text(rng.randint(0, 9)) + rng.choice(full)[1][:rng.randint(0, 200)] + " " + text(rng.randint(0, 9)))
            for k in range(80)] + [(200, None), (201, ""), (202, "..."), (None, full[0][1]), (79, full[1][1])]
    bench = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, item_id int")
    want = expected(docs, items, 10)
    got = benchmark_overlaps(df, bench).collect()
    assert sorted(((r.doc_id, r.n_words, [k for s in r.hits for k in range(s.first_word, s.end_word)], r["items"])
                   for r in got), key=str) == want
    kept = without_overlaps(df, bench)
    assert kept.columns == df.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted((i for i, _, hit, _ in want if not hit), key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in benchmark_overlaps(docs, bench).collect()] == [(1, 2, [], [])]
    assert without_overlaps(docs, bench).count() == 1
    assert benchmark_overlaps(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
