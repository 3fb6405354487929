import base64
import gzip
import hashlib
import random

from parcelflow.llm import warc

PAGES = "page_id long, url string, html string, payload int"


def expected(rows):
    out = []
    for i, _, html in rows:
        data = (html or "").encode()
        same = min(j for j, _, other in rows if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out.append((i, len(data), digest, "response" if same == i else "revisit", None if same == i else same))
    return sorted(out)


def test_round_trip(spark, tmp_path):
    rng = random.Random(1)
    rows = [(k, f"http://x.example/{k}", rng.choice(["", None, "<p>é</p>", "a\r\n\r\nWARC/1.1\r\n", str(k) * rng.randint(1, 9000)]))
            for k in range(200)] + [(900, None, "y" * 3_000_000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], PAGES)
    warc.write_archives(warc.page_records(pages.repartition(3)), str(tmp_path))
    read = warc.read_archives(spark, str(tmp_path))
    got = read.select(warc.page_id("record_id"), "payload_bytes", "payload_digest", "record_type", warc.page_id("refers_to")).collect()
    assert sorted(map(tuple, got)) == expected(rows)
    payloads = {r.record_id: bytes(r.payload).decode() for r in read.where("record_type = 'response'").collect()}
    assert all(payloads[f"urn:page:{i}"] == (html or "") for i, _, html in rows if f"urn:page:{i}" in payloads)
    assert len(payloads) == sum(r[3] == "response" for r in expected(rows))


def test_filters_reach_the_reader_and_payloads_stay_packed(spark, tmp_path):
    pages = spark.createDataFrame([(k, f"u{k}", "same" if k % 2 else str(k), 0) for k in range(20)], PAGES)
    warc.write_archives(warc.page_records(pages), str(tmp_path))
    slim = warc.read_archives(spark, str(tmp_path), "record_id string, record_type string, target_uri string, payload_bytes long")
    found = slim.where("record_type = 'revisit' AND target_uri IN ('u3', 'u4', 'u5')")
    assert sorted(r.target_uri for r in found.collect()) == ["u3", "u5"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "FilterExec" not in plan and "record_type#" not in plan.split("Filter")[-1].split("BatchScan")[0]


def test_archives_of_other_programs(tmp_path):
    def record(kind, uri, body):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{uri}>\r\nWARC-Target-URI: {uri}\r\nContent-Length: {len(body)}\r\n\r\n"
        return head.encode() + body + b"\r\n\r\n"

    # Made-up records, one of them longer than what is read at a time.
    records = [record("warcinfo", "i", b"software: x\r\n"), record("resource", "a", b"z" * 200_000), record("resource", "b", b"end")]
    for name, data in (("plain", b"".join(records)), ("packed", b"".join(map(gzip.compress, records)))):
        path = tmp_path / name
        path.write_bytes(data)
        store, root = warc.fs.FileSystem.from_uri(str(path))
        for wanted, count in (({}, 3), ({"record_type": {"resource"}}, 2), ({"target_uri": {"b"}}, 1)):
            with store.open_input_file(root) as file:
                rows = list(warc.read_records(file, wanted, True))
            assert len(rows) == count and rows[-1]["payload"] == b"end", name


def test_no_pages_and_short_payloads(spark, tmp_path):
    warc.write_archives(warc.page_records(spark.createDataFrame([], PAGES)), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
    pages = spark.createDataFrame([(1, "u", "ab", 0), (2, "u", "ab", 0), (3, "u", "abc", 0), (4, "u", "abc", 0), (None, None, "abc", 0)], PAGES)
    kinds = warc.page_records(pages, min_bytes=3).select("record_id", "record_type").collect()
    assert sorted(map(tuple, kinds)) == [("urn:page:", "response"), ("urn:page:1", "response"), ("urn:page:2", "response"),
                                         ("urn:page:3", "response"), ("urn:page:4", "revisit")]
