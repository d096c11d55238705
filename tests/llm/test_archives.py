"""Archives as they are found: images, old encodings, name lookups and no keys.  All records are made up for the test."""

import gzip
import hashlib

from cardwright.llm import archives

IMAGE = bytes(range(256)) * 3 + b"\r\n\r\nWARC/1.1\r\n\r\n\x00\xff"
PAGE = "<html>café</html>".encode("latin-1")


def arc(records):
    out = [b"filedesc://made-up.arc 0.0.0.0 20010101000000 text/plain 20\n1 0 made-up\nURL ...\n"]
    for url, date, kind, body in records:
        out.append(f"{url} 192.0.2.1 {date} {kind} {len(body)}\n".encode("latin-1") + body + b"\n")
    return b"".join(out)


def http(payload, extra=b""):
    return b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n" + extra + b"\r\n" + payload


def test_real_archives_convert_and_read_back(spark, scratch_dir):
    lookup = b"20010101000000\nexample.test. 300 IN A 192.0.2.1"
    one = arc([("dns:example.test", "20010101000000", "text/dns", lookup), ("http://example.test/é", "20010102000000", "text/html", http(PAGE)),
               ("http://example.test/i.png", "20010103000000", "image/png", http(IMAGE))])
    two = arc([("http://example.test/again.png", "20010101120000", "image/png", http(IMAGE, b"X-Key: none\r\n"))])
    table = spark.createDataFrame([("one.arc", one), ("two.arc.gz", gzip.compress(two)), ("empty.arc", None)], "name string, content binary")
    archives.write_warc(archives.arc_records(table), f"{scratch_dir}/warc")
    got = archives.read_warc(spark, f"{scratch_dir}/warc", "X-Key").collect()
    stored = {(r["record_type"], r["payload_digest"], r["payload_bytes"]) for r in got}
    sha = lambda payload: hashlib.sha256(payload).hexdigest()
    assert stored == {("resource", sha(lookup), len(lookup)), ("response", sha(PAGE), len(PAGE)), ("response", sha(IMAGE), len(IMAGE)), ("revisit", None, None)}
    # Of equal images the earlier capture is kept.
    (again,) = (r for r in got if r["record_type"] == "revisit")
    kept = archives.arc_records(table).where("url like '%again.png'").first()["record_id"]
    assert again["refers_to_id"] == f"<urn:uuid:{kept}>" and {r["key"] for r in got} == {None}
