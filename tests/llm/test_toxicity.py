import random

import numpy as np

from parcelflow.llm import toxicity as tox

INSULTS, PLAIN = ["zorp", "blarg", "fnord"], [f"plain{k}" for k in range(60)]


def text(rng, toxic, group=None):
    """Made-up words; invented insults stand for real ones."""
    words = [rng.choice(PLAIN) for _ in range(rng.randint(15, 40))]
    for _ in range(2 if toxic else 0):
        words[rng.randrange(len(words))] = rng.choice(INSULTS)
    if group:
        words[rng.randrange(len(words))] = group
    return " ".join(words)


def rows(rng, n):
    """One group is mentioned mostly in toxic texts, the other mostly in neutral ones."""
    out = []
    for k in range(n):
        toxic = k % 3 == 0
        group = ("women" if rng.random() < (0.9 if toxic else 0.1) else "men") if rng.random() < 0.7 else None
        out.append((k, text(rng, toxic, group), int(toxic)))
    return out


def test_held_out_texts_and_neutral_mentions(spark, monkeypatch):
    rng = random.Random(1)
    train = spark.createDataFrame(rows(rng, 400), "doc_id long, text string, toxic int")
    fresh = rows(random.Random(2), 300)
    docs = spark.createDataFrame(fresh + [(900, None, 1), (901, "", 1), (None, "x", 0)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in tox.toxicity(docs, tox.train(train)).collect()}
    assert len(got) == 303 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    assert np.mean([got[k].predicted == t for k, _, t in fresh]) > 0.97

    neutral = [(2 * k + j, t.replace("plain7", g), 0) for k, t in enumerate(text(rng, False) + " plain7" for _ in range(40))
               for j, g in enumerate(("women", "men"))]
    pairs = spark.createDataFrame(neutral, "doc_id long, text string, toxic int")

    def gap(weight):
        monkeypatch.setattr(tox, "COUNTERFACTUAL", weight)
        score = {r.doc_id: np.log(r.score / (1 - r.score)) for r in tox.toxicity(pairs, tox.train(train)).collect()}
        return np.mean([abs(score[k] - score[k + 1]) for k in range(0, 80, 2)])

    assert gap(10.0) < 0.3 * gap(0.0)


def test_no_labels_and_one_label(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, "c d", 0)], "doc_id long, text string, toxic int")
    for known in (docs.limit(0), docs):
        assert all(r.score < 0.5 for r in tox.toxicity(docs, tox.train(known)).collect())
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1)], "doc_id long, toxic int")
    assert [tuple(r) for r in tox.labelled_sample(docs.drop("toxic"), labels).collect()] == [(1, "a b", 1)]
