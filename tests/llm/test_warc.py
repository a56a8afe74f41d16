"""Web archives: every record comes back through the index."""

from __future__ import annotations

from base64 import b32encode
from hashlib import sha1

from ledgerlake.llm import warc

PAGES = [  # invented pages
    (5, "http://a.example.org/x?q=1", "<p>one</p>"),
    (3, "https://a.example.org:8080/x y", "<p>one</p>"),
    (9, None, "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"),
    (7, "http://a.example.org/x?q=1", None),
    (2**60 + 1, "no scheme", ""),
    (11, "http://[bad", "é\r\n\r\n" * 9000),
]


def archived(spark, pages, folder):
    captures = warc.write_archives(warc.mark_revisits(pages), folder)
    return warc.build_index(captures, folder, block_lines=2)


def test_round_trip(spark, scratch):
    folder = "file://" + scratch.removeprefix("file:")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = archived(spark, pages, folder)
    got = {r["page_id"]: r for r in warc.read_captures(warc.look_up(pages, index)).collect()}
    first = {"<p>one</p>": 3, "": 7}
    assert set(got) == {p for p, _, _ in PAGES}
    for page_id, _, html in PAGES:
        data, r = (html or "").encode(), got[page_id]
        refers_to = first.get(html or "", page_id)
        assert r["refers_to"] == (None if refers_to == page_id else refers_to)
        assert r["record_type"] == ("response" if refers_to == page_id else "revisit")
        assert r["payload"] == (data if refers_to == page_id else None)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), b32encode(sha1(data).digest()).decode())
    unknown = spark.createDataFrame([("http://zzz.example/", 1), ("", 0)], "url string, page_id long")
    assert warc.look_up(unknown, index).count() == 0


def test_url_keys():
    assert warc.url_key("http://u@A.Example.org:80/p?q#f") == "org,example,a)/p?q#f"
    assert warc.url_key(None) == ""


def test_no_pages(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    index = archived(spark, none, "file://" + scratch.removeprefix("file:"))
    assert warc.read_captures(warc.look_up(none, index)).count() == 0
