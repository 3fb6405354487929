import random

import numpy as np

from parcelflow.llm import language_id as lid

#: Syllables of three made-up languages.
SOUNDS = {"xa": "ka to mi su re no".split(), "xb": "sch ung ein keit äu ber".split(), "xc": "ção ñe eau oi ê lle".split()}


def text(rng, lang, n=40):
    return " ".join("".join(rng.choice(SOUNDS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(1)
    known = [(k, text(rng, lang), lang) for k, lang in enumerate(rng.choice(["xa", "xa", "xa", "xb", "xc"]) for _ in range(300))]
    coder = lid.train(spark.createDataFrame(known + [(800, "ka", None), (801, None, "xa")], "doc_id long, text string, lang string"))
    fresh = [(k, text(rng, lang, rng.randint(3, 50)), lang) for k, lang in enumerate(sorted(SOUNDS) * 50)]
    odd = [(900, None, "u"), (901, "", "u"), (902, "12 34 !?", "u"), (903, "日本", "u"), (903, "日本", "u"), (None, "ka to", "u")]
    got = lid.languages(spark.createDataFrame(fresh + odd, "doc_id long, text string, lang_pred string"), coder).collect()
    assert len(got) == len(fresh) + len(odd) and all(0 <= r.score <= 1 for r in got)
    found = {r.doc_id: r for r in got}
    assert np.mean([found[k].lang_pred == lang for k, _, lang in fresh]) > 0.98
    assert [found[k].lang_pred for k in (900, 901, 902)] == ["und"] * 3 and found[903].lang_pred in SOUNDS


def test_codewords_are_far_apart_and_survive_wrong_bits():
    for n in (2, 3, 4, 20, 100):
        codes = lid.codewords(n)
        apart = (codes.shape[1] - codes @ codes.T) // 2 + np.eye(n, dtype=int) * 1000
        assert apart.min() >= codes.shape[1] // 4 and (n < 3 or (abs(codes.sum(0)) < n).all())
    codes = lid.codewords(6)
    coder = lid.Coder(list("abcdef"), codes, np.eye(codes.shape[1], dtype=np.float32), np.ones(codes.shape[1]))
    wrong = codes.astype(np.float32).copy()
    wrong[:, :2] *= -1
    assert lid.decode(wrong, coder)[0].tolist() == list(range(6))
    middle = (codes[:1] + codes[1:2]) / 2
    assert lid.decode(middle.astype(np.float32), coder)[2].all()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "ka to", None)], "doc_id long, text string, lang string")
    assert lid.train(docs) is None
    assert [r.lang_pred for r in lid.languages(docs, None).collect()] == ["und"]
