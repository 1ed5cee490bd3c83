from __future__ import annotations

import base64
import hashlib

import pytest

from ledgerline.llm.web_archives import read_archives, resolve_revisits, write_archives
from ledgerline.session import new_run_folder

PAGES = "page_id long, url string, html string"
# Payloads made up for the test; one looks like the start of a record.
ROWS = [
    (1, "http://a.example/", "<p>same é</p>"),
    (2, "http://b.example/x y\r\nEvil: 1", "<p>same é</p>"),
    (3, None, None),
    (4, "http://c.example/", ""),
    (5, "http://d.example/", "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"),
    (9, "http://a.example/", "<p>same é</p>"),
    (7, "http://e.example/", "line\r\n\r\n"),
]


@pytest.mark.parametrize("min_bytes", [0, 1])
def test_round_trip(spark, min_bytes):
    path = new_run_folder(spark, "archives")
    write_archives(resolve_revisits(spark.createDataFrame(ROWS, PAGES), min_bytes), path)
    rows = {r.page_id: r for r in read_archives(spark, path).collect()}
    assert len(rows) == len(ROWS)
    for page, _, html in ROWS:
        payload = (html or "").encode()
        equal = [p for p, _, h in ROWS if (h or "") == (html or "") and len(payload) >= min_bytes]
        refers = max(equal, default=page) if max(equal, default=page) != page else None
        r = rows[page]
        assert (r.record_type, r.refers_to) == ("revisit" if refers else "response", refers)
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload is None if refers else bytes(r.payload) == payload


def test_odd_tables(spark):
    rows = [(None, None, "x"), (3, "u", "x"), (3, "u", "x")]
    kinds = resolve_revisits(spark.createDataFrame(rows, PAGES)).select("page_id", "record_type").collect()
    assert sorted(map(str, kinds)) == sorted(
        ["Row(page_id=3, record_type='response')"] * 2 + ["Row(page_id=None, record_type='revisit')"]
    )
    path = new_run_folder(spark, "archives")
    write_archives(resolve_revisits(spark.createDataFrame([], PAGES)), path)
    assert read_archives(spark, path).count() == 0
