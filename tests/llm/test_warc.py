"""Archives: an exact round trip, and reading a selection through the index."""

import gzip
import hashlib

from ledgerline.llm import warc

LONG = "<p>é" + "x" * 200
PAGES = [
    (5, "http://a.example/", LONG), (3, "http://b.example/ü x", LONG), (9, None, LONG), (3, "http://b.example/ü x", LONG),
    (None, "http://n.example/", LONG), (1, "u", "short"), (2, "v", "short"), (4, "w", None), (6, "z", ""),
    (7, "crlf", "a\r\n\r\nb\r\nContent-Length: 3\r\n\r\n" + "y" * 100), (8, "big", "long text " * 200_000),
]


def archive(spark, scratch, rows=PAGES):
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, digest string")
    return warc.write_archives(pages, f"{scratch}/out")


def test_round_trip(spark, scratch):
    index = archive(spark, scratch)
    got = {}
    for r in warc.read_records(index, f"{scratch}/out").collect():
        got.setdefault(r.page_id, []).append(r)
    assert sum(map(len, got.values())) == len(PAGES)
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        for r in got[page_id]:
            assert (r.stated_bytes, r.stated_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
            revisit = html == LONG and page_id != 3
            assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
            assert r.payload == (None if revisit else payload)
    assert got[9][0].url is None and got[1][0].url == "u"


def test_selection_reads_only_the_chosen_records(spark, scratch):
    index = archive(spark, scratch)
    got = warc.read_records(index.where("page_id in (1, 8)"), f"{scratch}/out").collect()
    assert sorted((r.page_id, len(r.payload)) for r in got) == [(1, 5), (8, 2_000_000)]


def test_files_are_plain_gzip_and_match_the_index(spark, scratch):
    rows = archive(spark, scratch).collect()
    for name in {r.file for r in rows}:
        with gzip.open(f"{scratch}/out/{name}") as f:
            assert f.read().count(b"WARC-Record-ID") == sum(r.file == name for r in rows)


def test_no_pages(spark, scratch):
    index = archive(spark, scratch, [])
    assert warc.read_records(index, f"{scratch}/out").collect() == []
