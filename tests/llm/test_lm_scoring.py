import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from parcelflow.llm import lm_scoring as lm


def tokens(text):
    return re.findall("[A-Za-z0-9À-߿]+|[^\x00-\x20]|\n", text or "")


def brute_loss(text, texts, weight, n_words):
    """The same model with dictionaries; ``texts`` are all others."""
    words, pairs = Counter(), Counter()
    for t in map(tokens, texts):
        words.update(t)
        words[None] += bool(t)
        pairs.update(zip([None, *t], t))
    size = sum(n for w, n in words.items() if w)
    total, found = 0, tokens(text)
    for before, word in zip([None, *found], found):
        chance = (weight * words[word] + 1) / (weight * size + n_words)
        total -= math.log((weight * pairs[before, word] + lm.PRIOR * chance) / (weight * words[before] + lm.PRIOR))
    return total / len(found)


@pytest.mark.parametrize("block_bytes", [lm.BLOCK_BYTES, 25])
def test_losses_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lm, "BLOCK_BYTES", block_bytes)
    good = ["The cat sat.", "A cat, a hat: été 12 «où»", "the mat\nthe cat sat", "the cat sat. 我们 the cat"]
    rows = [*enumerate(good + ["zzz ### qq", "$$$ zq zq", "the zq привет мир", "", " \t"]), (9, None), (None, "cat"), (None, "zq zq")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, target string")
    target = spark.createDataFrame([(0,), (1,), (2,), (2,), (3,), (None,), (99,)], "doc_id long")
    got = lm.cross_entropy_difference(docs, target).collect()
    sizes = [sum(len(tokens(t)) for t in part) for part in (good, [t for _, t in rows])]
    n_words = len({w for _, t in rows for w in tokens(t)})
    want = []
    for i, t in rows:
        losses = [brute_loss(t, [x for j, x in enumerate(part) if x is not t], sizes[0] / size, n_words) if tokens(t) else None
                  for part, size in ((good, sizes[0]), ([x for _, x in rows], sizes[1]))]
        want.append((i, len(tokens(t)), *losses))
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    for r, w in zip(sorted(got, key=order), sorted(want, key=order), strict=True):
        assert tuple(r)[:2] == w[:2]
        assert (r.target_loss, r.background_loss) == ((None, None) if w[2] is None else pytest.approx(w[2:], abs=1e-9))
    score = {r.doc_id: r.score for r in got}
    assert min(score[0], score[2], score[3]) > max(score[4], score[5])


def test_words_beyond_ascii_are_told_apart(spark):
    good, bad = "кошка сидит дома", "купите дешево сейчас"
    docs = spark.createDataFrame([(k, good if k % 2 else bad) for k in range(20)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm.cross_entropy_difference(docs, docs.where("doc_id % 2 = 1 AND doc_id < 15")).collect()}
    assert min(score[k] for k in (15, 17, 19)) > 0 > max(score[k] for k in range(0, 20, 2))


def test_without_target_nothing_is_preferred(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "other")], "doc_id long, text string")
    assert [abs(r.score) < 1e-9 for r in lm.cross_entropy_difference(docs, docs.limit(0)).collect()] == [True, True]
    assert lm.cross_entropy_difference(docs.limit(0), docs).collect() == []


def test_size_of_a_large_vocabulary(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "array_join(transform(sequence(0, 99), k -> concat('w', id * 50 + k)), ' ') AS text")
    n_bytes, n_words, inside, size = lm._corpus_size(docs.repartition(4), docs.where("doc_id < 3").select("doc_id"))
    assert (inside, size) == (300, 30000) and n_words == pytest.approx(15050, rel=0.06)
    assert n_bytes == docs.selectExpr("sum(octet_length(text))").first()[0]


def test_order_of_hashes_that_differ_in_their_last_bits():
    hashes = np.array([9 << 32, 7, 5, 7, 6, 5, 9 << 32], np.uint64)
    assert lm._order(hashes).tolist() == [2, 5, 4, 1, 3, 0, 6]
    assert lm._order(hashes[:0]).tolist() == []


def test_each_block_is_told_the_sums_of_what_it_asked():
    texts = [" ".join(f"w{k % 700}" for k in range(n, 3 * n)) for n in (400, 900)]
    blocks = [pa.table({"block": [b, b], "doc_id": [b, b], "text": [t, None], "in_target": [False, b == 1]}) for b, t in enumerate(texts)]
    asked = pa.concat_tables([lm._ask(50)(rows) for rows in blocks])
    # Sixteen bytes for each word or pair, in one value for each bucket.
    assert asked.schema.names == ["bucket", "block", "counts"] and asked.num_rows == 100
    told = pa.concat_tables([lm._tell(asked.filter(pa.array(asked.column("bucket").to_numpy() == k))) for k in range(50)])
    grams = [lm._with_pairs(words, ends) for words, _, ends in (lm._grams(rows.column("text")) for rows in blocks)]
    for b, own in enumerate(grams):
        sums, _ = lm._unpacked(told.filter(pa.array(told.column("block").to_numpy() == b)).column("counts"), lm._SUM)
        seen = np.unique(own)
        assert sums["background"].tolist() == [sum(int((g == s).sum()) for g in grams) for s in seen]
        assert sums["target"].tolist() == [int((grams[1] == s).sum()) for s in seen]
