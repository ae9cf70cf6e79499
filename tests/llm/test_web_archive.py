"""Web archives: pages written, normalised and read back record by record."""

import gzip
import hashlib
import json

import pytest

from ledgerlens.llm import web_archive as wa

# Made-up pages: equal payloads of both sizes, missing fields, line breaks that look like record ends.
LONG = "<p>é" + "x" * 200
ROWS = [
    (1, "http://a/ b\r\nX: y", LONG), (2, None, LONG), (9, "http://c", LONG), (3, "", None), (4, "u", ""), (5, "u", "short"),
    (6, "u", "short"), (7, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 20), (8, "u", "y" * 3_000_000), (0, "u", "z" * 99), (10, "u", "z" * 99),
]


def test_pages_survive_and_copies_are_revisits(spark, out_dir):
    pages = spark.createDataFrame([(*r, "x") for r in ROWS], "page_id long, url string, html string, digest string")
    archives = wa.archive_pages(pages.repartition(3), f"{out_dir}/out").cache()
    assert archives.agg({"records": "sum"}).first()[0] == len(ROWS)
    got = {r.page_id: r for r in wa.read_archives(archives).collect()}
    assert len(got) == len(ROWS)
    for page_id, _, html in ROWS:
        payload, row = (html or "").encode(), got[page_id]
        copy = html == LONG and page_id != 1
        assert (row.record_type, row.refers_to) == (("revisit", 1) if copy else ("response", None))
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.payload == (None if copy else payload)


def test_members_are_separate_and_indexed(out_dir):
    records = [
        wa.record_bytes({"page_id": i, "url": "u", "digest": "d", "size": i * 1000, "refers_to": None, "payload": b"a" * i * 1000})
        for i in range(5)
    ]
    whole, members = f"{out_dir}/whole.gz", f"{out_dir}/members.gz"
    with open(whole, "wb") as file:
        file.write(gzip.compress(b"".join(records)))
    with open(members, "wb") as file:
        file.write(b"".join(gzip.compress(r) for r in records))
    for path in (whole, members):
        assert wa.normalise_archive(path, path + ".new") == 5
        with open(path + ".new.index") as file:
            index = [json.loads(line) for line in file]
        with open(path + ".new", "rb") as file:
            content = file.read()
        parts = [content[e["offset"] : e["offset"] + e["length"]] for e in index]
        assert b"".join(parts) == content and [gzip.decompress(p) for p in parts] == records
    with open(whole, "rb") as file:
        cut = file.read()[:-40]
    with open(f"{out_dir}/cut.gz", "wb") as file:
        file.write(cut)
    with pytest.raises(EOFError):
        wa.normalise_archive(f"{out_dir}/cut.gz", f"{out_dir}/cut.new")


def test_many_small_records(out_dir):
    plain = {"page_id": 1, "url": "u", "digest": "d", "size": 9, "refers_to": None, "payload": b"a" * 9}
    records = [wa.record_bytes(plain | {"page_id": i}) for i in range(20_000)]
    for name, data in ("whole", gzip.compress(b"".join(records))), ("members", b"".join(gzip.compress(r, 1) for r in records)):
        with open(f"{out_dir}/{name}.gz", "wb") as file:
            file.write(data)
        with open(f"{out_dir}/{name}.gz", "rb") as file:
            archive = wa._Inflated(file)
            for record in records:
                head = archive.until(b"\r\n\r\n")
                assert head + b"".join(archive.take(len(record) - len(head))) == record
            assert archive.until(b"\r\n\r\n") == b""


def test_cut_archives_are_errors(out_dir):
    record = wa.record_bytes({"page_id": 1, "url": "u", "digest": "d", "size": 9, "refers_to": None, "payload": b"a" * 9})
    for data in (gzip.compress(record)[:-4], gzip.compress(record[:30]), gzip.compress(record[:-2]), gzip.compress(record * 2)[:15]):
        with open(f"{out_dir}/part.gz", "wb") as file:
            file.write(data)
        with pytest.raises(EOFError):
            wa.normalise_archive(f"{out_dir}/part.gz", f"{out_dir}/part.new")


def test_no_pages(spark, out_dir):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert wa.read_archives(wa.archive_pages(empty, f"{out_dir}/none")).count() == 0
