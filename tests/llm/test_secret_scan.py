import hashlib
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from parcelflow.llm import secret_scan as scan


def key(rng, n=40):
    return hashlib.sha256(str(rng.random()).encode()).hexdigest()[:n]


def texts():
    """Made-up credentials and harmless strings that look like them, with what is to be masked."""
    rng = random.Random(3)
    rows = []
    for k in range(240):
        secret = key(rng)
        kind = k % 6
        if kind == 0:
            rows.append((f'Then set token = "{secret}" and go on.', [secret]))
        elif kind == 1:
            rows.append((f"api_key: {secret}\nnext line", [secret]))
        elif kind == 2:
            rows.append((f"See https://x.example/files/{secret}/index.html for more", []))
        elif kind == 3:
            rows.append((f"Card {rng.randrange(10**15, 10**16)} was charged", []))
        elif kind == 4:
            rows.append((f"Write to some.person.{k}@mail.example.com today", []))
        else:
            rows.append(("Nothing to see in this text at all.", []))
    return rows


def test_masks_secrets_and_nothing_else(spark):
    rows = texts()
    docs = spark.createDataFrame([(k, t, len(t), "v") for k, (t, _) in enumerate(rows)], "doc_id long, text string, n_chars long, value string")
    out = {r.doc_id: r for r in scan.mask_secrets(docs).collect()}
    assert len(out) == len(rows)
    for k, (text, secrets) in enumerate(rows):
        for s in secrets:
            text = text.replace(s, scan.MASK)
        assert (out[k].text, out[k].n_chars, out[k].value) == (text, len(text), "v")


def test_labelled_findings_teach_the_forest(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(k, f"commit {key(rng)} merged" if k % 2 else f"use {key(rng)} to log in") for k in range(80)],
                                 "doc_id long, text string")
    labelled = scan.candidates(docs.where("doc_id < 40")).selectExpr("value", "before", "after", "CAST(after LIKE '%log in%' AS double) label")
    # Only the surroundings differ, and only one word in them is a name for secrets.
    got = scan.find_secrets(docs.selectExpr("doc_id", "replace(text, 'use ', 'password ') text"),
                            labelled.selectExpr("value", "replace(before, 'use ', 'password ') before", "after", "label")).collect()
    assert len(got) == 80 and all(r.secret == (r.doc_id % 2 == 0) for r in got)


def test_odd_rows(spark):
    rng = random.Random(9)
    a, b = key(rng), key(rng)
    long = "word " * 300_000 + f'token = "{a}"'
    rows = [(1, None), (2, ""), (3, f"\x01 token={a} \x01\x02\x01\x03 token={b}\x01"), (3, f"token={a}"), (None, f"token={b}"), (4, long),
            (5, "x" * 200_000), (6, "1234567890123456789")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(scan.mask_secrets(docs).collect(), key=str)
    want = sorted(((i, t and t.replace(a, scan.MASK).replace(b, scan.MASK)) for i, t in rows), key=lambda r: str(r))
    assert sorted(map(tuple, got), key=str) == want
    assert scan.mask_secrets(docs.limit(0)).collect() == []
    assert scan.find_secrets(docs.where("doc_id = 2")).collect() == []


def test_stays_in_the_jvm(spark):
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(texts()[:12])], "doc_id long, text string")
    plan = scan.find_secrets(docs)._jdf.queryExecution().executedPlan().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))


def test_long_names_stay_with_their_values(spark):
    """The credentials are made up for this test."""
    rng = random.Random(11)
    rows = texts()
    keys = [key(rng) for _ in range(2)]
    named = [f"OAUTH2_CLIENT_SECRET={keys[0]}", f'S3_SECRET_ACCESS_KEY: "{keys[1]}"']
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(named + [text for text, _ in rows])], "doc_id long, text string")
    out = {r.doc_id: r.text for r in scan.mask_secrets(docs).where("doc_id < 2").collect()}
    assert [out[k] for k in (0, 1)] == [text.replace(k, scan.MASK) for text, k in zip(named, keys)]


def test_short_and_odd_passwords(spark):
    """The credentials are made up for this test."""
    named = [('password = "Tr0ub4dor&3"', "Tr0ub4dor&3"), ("DB_PASSWORD=hunter2", "hunter2"), ("OAUTH2_CLIENT_SECRET=swordfish", "swordfish"),
             ("use postgres://admin:s3cr!t@db.example.com/x now", "s3cr!t"), ("at amqp://app:averylongpassword12345@mq.example.com", "averylongpassword12345"),
             ("passphrase: 'correct horse battery'", "correct horse battery"), ("Password: required", None), ("the author: somebody", None),
             ("password:          hunter2x9", "hunter2x9"), ("<db.password>hunter2</db.password>", "hunter2"), ("curl -u admin:s3same https://x.example", "s3same"),
             ("-----BEGIN RSA PRIVATE KEY-----\nMIIEpA\nIBAAKC/+x=\n-----END RSA PRIVATE KEY-----", "\nMIIEpA\nIBAAKC/+x=\n"),
             ("docker run -u 1000:1000 image", None), ("<author>somebody</author>", None),
             ("see https://x.example:8080/a?mail=me@x.example", None), ("max_tokens=2048", None)]
    rows = [text for text, _ in named] * 4 + [text for text, _ in texts()]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in scan.mask_secrets(docs).where(f"doc_id < {len(named)}").collect()}
    assert [out[k] for k in range(len(named))] == [text.replace(s, scan.MASK) if s else text for text, s in named]


def test_verdicts_without_both_kinds(spark):
    """The credentials are made up for this test."""
    rows = [text for text, secrets in texts() if not secrets][:40]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in scan.mask_secrets(docs).collect()} == dict(enumerate(rows))
    only = spark.createDataFrame([(1, "password=hunter2")], "doc_id long, text string")
    assert [r.text for r in scan.mask_secrets(only).collect()] == [f"password={scan.MASK}"]


def test_verdicts_after_an_observed_write(spark, tmp_path):
    """A session that has observed a write can't send itself to tasks; the forest must not need that."""
    seen = Observation("rows")
    spark.range(3).observe(seen, F.count("*").alias("n")).write.parquet(str(tmp_path / "rows"))
    assert seen.get == {"n": 3}
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(texts())], "doc_id long, text string")
    assert scan.find_secrets(docs).checkpoint().where("secret").count() == 80
