import random
import re

from parcelflow.llm.substring_dedup import cut_repeats

WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(rows, n):
    """Kept words by comparing every window with those of all earlier documents."""
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    starts = {}
    for i, w in words:
        for k in range(len(w) - n + 1):
            if i is not None:
                starts.setdefault(tuple(w[k:k + n]), set()).add(i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - n + 1):
            if i is not None and min(starts[tuple(w[k:k + n])]) < i:
                gone |= set(range(k, k + n))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def order(rows):
    return sorted(rows, key=str)


def run(spark, rows, n, parts=5):
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, context string")
    got = cut_repeats(df.repartition(parts), n).collect()
    for r in got:
        assert sum(s.end_word - s.first_word for s in r.repeats) == r.n_removed
        assert all(a.end_word < b.first_word for a, b in zip(r.repeats, r.repeats[1:]))
    return order((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got)


def test_random_mosaics_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{k}é" for k in range(12)] + ["a"] * 4
    pieces = [[rng.choice(words) for _ in range(rng.randint(1, 30))] for _ in range(25)]
    rows = []
    for i in range(120):
        parts = [rng.choice(pieces) if rng.random() < 0.6 else [rng.choice(words) for _ in range(rng.randint(1, 25))]
                 for _ in range(rng.randint(1, 6))]
        rows.append((i * 3, rng.choice([" ", "  ", "\n", " \t"]).join(x for p in parts for x in p)))
    rng.shuffle(rows)
    for n in (6, 13):
        assert run(spark, rows, n) == order(expected(rows, n))


def test_one_passage_in_very_many_contexts(spark):
    rng = random.Random(5)
    line = "this very line stands in all of the many texts here today ok"
    rows = [(i, " ".join([str(rng.random()) for _ in range(9)] + [line] + [str(rng.random()) for _ in range(9)]))
            for i in range(300)]
    got = run(spark, rows, 7, parts=2)
    assert got == order(expected(rows, 7))
    assert sum(r[2] == 13 for r in got) == 299


def test_odd_rows(spark):
    text = " ".join(f"t{k}" for k in range(20))
    rows = [(5, text), (5, text), (None, text), (7, text), (8, None), (9, ""), (10, " \n "), (11, "same " * 40), (12, "same " * 13)]
    got = run(spark, rows, 13)
    assert got == order(expected(rows, 13))
    assert run(spark, [], 13) == []


def test_very_long_text(spark):
    rng = random.Random(1)
    long = " ".join(str(rng.randrange(10**6)) for _ in range(500_000))
    got = run(spark, [(1, long), (2, "begin " + long + " end")], 13)
    assert [(r[1], r[2], r[3] == long or r[3]) for r in got] == [(500_000, 0, True), (500_002, 500_000, "begin end")]
